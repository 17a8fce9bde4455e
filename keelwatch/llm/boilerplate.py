"""Remove lines that repeat across many pages of a site. No Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.frames import nest_row, broadcast_if_small, stage
from keelwatch.operators.lookup import join_dimension
from keelwatch.session import configure

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL for use as the site key, or null if it has no host."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = 0.02,
    min_pages: int = 2,
) -> DataFrame:
    """Find lines that appear on more than `max_share` of a site's pages and at least `min_pages`.

    Returns `site`, `line_hash`, `n_pages` and `site_pages`. The default `min_pages` only requires a
    line to repeat, since on a small site a single page already exceeds `max_share`. Both counts are
    partially aggregated before the shuffle, so large sites and very common lines do not cause skew.
    """
    configure(docs.sparkSession)
    pages = docs.select(_site_column(site), _split_lines(F.col("text")).alias("lines"))
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    distinct_hashes = F.array_compact(
        F.array_distinct(F.transform("lines", _line_hash))
    )
    frequent_lines = (
        pages.select("site", F.explode(distinct_hashes).alias("line_hash"))
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    with_totals = join_dimension(frequent_lines, site_totals, "site", "inner")
    return with_totals.where(F.col("n_pages") / F.col("site_pages") > max_share)


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = 0.02,
    min_pages: int = 2,
    *,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from every page of their site.

    Lines are split on line feeds and compared ignoring leading and trailing ASCII whitespace. Blank
    lines are never boilerplate, and retained lines are not modified.

    If a site has many duplicates of a page, all of that page's lines are frequent and every
    duplicate would be emptied. With `spare_copies`, a second pass recounts lines over only the
    pages that would retain at least half their bytes. Duplicates then keep their body text and lose
    only the boilerplate found in that second pass.

    Returns one row per input row, with `row` (the input columns, nested in a struct to avoid name
    collisions), `n_lines`, `n_removed` and `kept_text`.

    Every row counts as a page of its site, including duplicate rows and rows with null text. Rows
    with a null or empty site are grouped as one site. Null text has no lines and stays null; a page
    containing only boilerplate becomes empty. A line on exactly `max_share` of the pages is kept.
    Empty input returns no rows.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    pages = nest_row(docs, _site_column(site))
    cleaned = _remove_lines(
        pages, find_boilerplate_lines(docs, site, max_share, min_pages)
    )
    if spare_copies:
        is_duplicate = F.octet_length("kept_text") < F.octet_length("row.text") / 2
        non_duplicates = cleaned.where(~is_duplicate.eqNullSafe(True)).select(
            "site", "row.text"
        )
        cleaned = _remove_lines(
            pages, find_boilerplate_lines(non_duplicates, "site", max_share, min_pages)
        )
    return cleaned.drop("site")


def _remove_lines(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    # Each site's array has fewer than (mean lines per page / max_share) hashes, at any page count.
    hashes_by_site = (
        boilerplate.groupBy("site")
        .agg(F.sort_array(F.collect_list("line_hash")).alias("boilerplate"))
        .withColumn("strides", _strides(F.array_size("boilerplate")))
    )
    pages = join_dimension(
        pages, broadcast_if_small(stage(hashes_by_site, "boilerplate")), "site"
    )
    pages = pages.withColumn("lines", _split_lines(F.col("row.text")))
    masked_lines = F.zip_with(
        "lines", F.transform("lines", _line_hash), _null_if_boilerplate
    )
    return pages.withColumn("kept", F.array_compact(masked_lines)).select(
        "row",
        "site",
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("lines") - F.array_size("kept"))
        .cast("long")
        .alias("n_removed"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def _strides(size: Column) -> Column:
    """Return the binary search strides: the powers of two up to `size`, in descending order."""
    exponents = F.sequence(F.length(F.bin(size)) - 1, F.lit(0))
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _null_if_boilerplate(line: Column, line_hash: Column) -> Column:
    """Return the line, or null if its hash is in the site's sorted `boilerplate` array.

    Uses binary search, since a linear scan would be quadratic for a long page that a site repeats.
    """

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get("boilerplate", next_index) <= line_hash, next_index
        ).otherwise(index)

    candidate_hash = F.get("boilerplate", F.aggregate("strides", F.lit(0), advance))
    return F.when(candidate_hash == line_hash, None).otherwise(line)


def _site_column(site: Column | str) -> Column:
    column = F.col(site) if isinstance(site, str) else site
    return F.coalesce(column.cast("string"), F.lit("")).alias("site")


def _split_lines(text: Column) -> Column:
    return F.split(text.cast("string"), "\n")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line to identify it within a site. Returns null for a blank line."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
