"""Deduplicate repeated runs of lines in pure Spark SQL, keeping the first occurrence.

Each line is hashed to a 63-bit id. A line that occurs once cannot be part of a duplicate run, so
documents are split into sequences of recurring lines. A single suffix array is built over the
distinct sequences, and its longest common prefix (LCP) intervals that meet the minimum length
identify the duplicate runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fareledger.llm.corpus import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    bind_once,
    lookup_table,
)
from fareledger.llm.prefix_doubling import build_suffix_array, with_preceding_value
from fareledger.sources.scratch import Workspace, workspace

# Split on a line feed followed by a non-blank line, so blank lines stay with the preceding line.
_LINE_SPLIT_PATTERN = r"\n(?=[ \t\x0B\f\r]*+\S)"

_POSITION_KEY = (*DOC_KEY, "start")


def _assign_line_ids(texts: DataFrame) -> DataFrame:
    content = substring_index("content", "\n", 1)
    return (
        texts.select(
            *DOC_KEY,
            posexplode(split("text", _LINE_SPLIT_PATTERN)).alias("line", "content"),
        )
        .filter((col("line") > 0) | content.rlike(r"\S"))
        .select(
            *DOC_KEY, "line", shiftrightunsigned(xxhash64(content), 1).alias("line_id")
        )
    )


def _find_recurring_sequences(
    lines: DataFrame, work: Workspace, min_lines: int
) -> DataFrame:
    """Return the ``start`` and ``line_ids`` of each maximal sequence of recurring lines."""
    recurring_ids = work.store(
        lines.groupBy("line_id").count().filter(col("count") > 1).select("line_id")
    )
    island_id = col("line") - dense_rank().over(
        Window.partitionBy(*DOC_KEY).orderBy("line")
    )
    sorted_lines = sort_array(collect_list(struct("line", "line_id")))
    return (
        lines.join(recurring_ids, "line_id", "semi")
        .distinct()
        .withColumn("stretch", island_id)
        .groupBy(*DOC_KEY, "stretch")
        .agg(F.min("line").alias("start"), sorted_lines["line_id"].alias("line_ids"))
        .filter(size("line_ids") >= min_lines)
        .drop("stretch")
    )


def _find_duplicate_runs(
    distinct_sequences: DataFrame,
    work: Workspace,
    min_lines: int,
    doublings_per_pass: int,
) -> DataFrame:
    """Find duplicate runs in the distinct sequences: all but the earliest in each LCP interval."""
    symbols = distinct_sequences.select(
        "sequence",
        size("line_ids").alias("size"),
        posexplode("line_ids").alias("position", "rank"),
    ).withColumn("remaining", col("size") - col("position"))
    suffixes, lcp_array = build_suffix_array(symbols, work, doublings_per_pass)

    interval_start = when(col("lcp") < min_lines, col("rank"))
    intervals = with_preceding_value(lcp_array, "opened", interval_start).select(
        "rank",
        coalesce(interval_start, "opened").alias("interval"),
        when(interval_start.isNull(), col("lcp")).alias("lcp"),
    )
    occurrences = work.store(
        suffixes.filter(col("remaining") >= min_lines)
        .join(distinct_sequences.drop("line_ids"), "sequence")
        .join(intervals, "rank")
        .select(
            *DOC_KEY,
            (col("start") + col("position")).alias("start"),
            "interval",
            least("lcp", "remaining").alias("shared"),
        )
    )
    duplicate_groups = work.store(
        occurrences.groupBy("interval")
        .agg(
            F.min(struct(*_POSITION_KEY)).alias("earliest"),
            F.min("shared").alias("length"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    return (
        occurrences.join(duplicate_groups, "interval")
        .filter(struct(*_POSITION_KEY) != col("earliest"))
        .select(*_POSITION_KEY, "length")
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``runs`` into ``[start, end)`` line ranges."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", col("start") + col("length"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )


def find_duplicate_line_runs(
    docs: DataFrame, min_lines: int = 1, doublings_per_pass: int = 2
) -> DataFrame:
    """Return a materialized table of the line ``runs`` to remove from each affected document."""
    with workspace(docs.sparkSession) as work:
        lines = work.store(_assign_line_ids(select_keyed_texts(docs)))
        sequences = work.store(_find_recurring_sequences(lines, work, min_lines))
        distinct_sequences = work.store(
            sequences.groupBy("line_ids")
            .agg(F.min(struct(*_POSITION_KEY)).alias("earliest"))
            .select("earliest.*", "line_ids")
            .sortWithinPartitions(*_POSITION_KEY)
            .withColumn("sequence", monotonically_increasing_id())
        )
        duplicate_sequences = sequences.join(
            distinct_sequences, list(_POSITION_KEY), "anti"
        ).select(*_POSITION_KEY, size("line_ids").alias("length"))
        duplicate_runs = _find_duplicate_runs(
            distinct_sequences, work, min_lines, doublings_per_pass
        )
        return lookup_table(
            _merge_runs(duplicate_sequences.unionByName(duplicate_runs))
        )


def _remove_lines(text: Column, removed_idx: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), removed_idx)
        return array_join(transform(remaining_idx, lambda i: get(lines, i)), "\n")

    return bind_once(split(text, _LINE_SPLIT_PATTERN), join_remaining)


def dedup_lines(
    docs: DataFrame, min_lines: int = 1, doublings_per_pass: int = 2
) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    Adds ``kept_text``, ``n_removed_lines`` and ``n_removed_runs``. "Earlier" means in a preceding
    document or at a preceding line of the same document, based on the original input. Lines are
    split on line feeds and compared exactly. Blank lines belong to the preceding line and neither
    count toward a run nor break it. Texts with nothing to remove are unchanged, even if null or
    empty; fully duplicated texts become empty. The package's rules on ids and duplicate rows apply.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        runs = coalesce(match["runs"], array())
        text = col("text").cast("string")
        removed_idx = flatten(
            transform(runs, lambda r: sequence(r["start"], r["end"] - 1))
        )
        return {
            "kept_text": when(match.isNull(), text).otherwise(
                _remove_lines(text, removed_idx)
            ),
            "n_removed_lines": size(removed_idx).cast("long"),
            "n_removed_runs": size(runs).cast("long"),
        }

    return join_results(
        docs,
        find_duplicate_line_runs(docs, min_lines, doublings_per_pass),
        build_result_columns,
    )
