"""Main text extraction from web pages, using the most common content paths of each host.

Scoring a page in isolation is unreliable, as its article may be shorter than a sidebar. However,
pages on the same host share a few templates. Each page therefore votes for the DOM path of its
highest-scoring container, votes are aggregated per host, and a second pass extracts the text at
the top-ranked paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import position
from loanloom.llm.batches import map_chunks, make_text_udf, to_utf8
from loanloom.llm.html_blocks import Container, Page, parse_page
from loanloom.operators.lookup import SkewAwareLookup

# Maximum number of paths kept per host, and the minimum number of votes each path needs.
NUM_TOP_PATHS = 8
MIN_VOTES = 2


def extract_main_text(
    pages: DataFrame, num_top_paths: int = NUM_TOP_PATHS, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Extract each page's article text, removing menus, ads, comments and other boilerplate.

    Uses the highest-ranked host path present in the page, falling back to the page's own
    highest-scoring container if no path matches or the URL has no host. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines; `<br>`
    also ends a block. Scripts are removed, and the title in an article's own header is kept. Null
    HTML gives empty text. Every input row produces an output row regardless of its `page_id`, and
    duplicate rows each vote. Other columns are ignored, and empty input gives empty output.

    Returns `page_id`, `url`, `text` and the `path` that was used.
    """
    pages_with_host_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        parse_host("url").alias("host"),
        to_utf8("html").alias("html"),
    )
    path_lookup = SkewAwareLookup.of(
        find_top_paths(pages, num_top_paths, min_votes), ["host"]
    )
    schema = "page_id long, url string, text string, path string"
    return map_chunks(
        path_lookup.attach(pages_with_host_df), "html", _extract_batch, schema
    )


def find_top_paths(
    pages: DataFrame, num_top_paths: int = NUM_TOP_PATHS, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the top `paths` per `host`, ordered by votes descending, then lexicographically."""
    best_path = make_text_udf(_find_best_paths, "string")("html")
    return (
        pages.groupBy(parse_host("url").alias("host"), best_path.alias("path"))
        .agg(F.count("*").alias("votes"))
        .filter((F.col("host") != "") & (F.col("votes") >= min_votes))
        .withColumn(
            "place", position(["host"], F.col("path").isNull(), F.desc("votes"), "path")
        )
        .filter(F.col("place") <= num_top_paths)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("place", "path"))).alias("ranking"))
        .select("host", F.array_compact("ranking.path").alias("paths"))
    )


def parse_host(url: str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if missing."""
    pattern = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(
        F.coalesce(F.regexp_extract(F.col(url).cast("string"), pattern, 1), F.lit(""))
    )


def _page(markup: bytes) -> Page:
    return parse_page(markup.decode(errors="replace"))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    """Return the path of each page's best container, or null (no vote) if its score is zero."""
    best_containers = (_page(markup).best() for markup in pages.to_pylist())
    return pa.array([c.path if c.score else None for c in best_containers], pa.string())


def _extract_batch(pages: pa.RecordBatch) -> dict:
    texts, selected_paths = [], []
    for markup, paths in zip(pages["html"].to_pylist(), pages["paths"].to_pylist()):
        page = _page(markup)
        containers = _select_containers(page, paths or [])
        texts.append(page.text(containers))
        selected_paths.append(containers[0].path)
    return {
        "page_id": pages["page_id"],
        "url": pages["url"],
        "text": pa.array(texts, pa.string()),
        "path": pa.array(selected_paths, pa.string()),
    }


def _select_containers(page: Page, paths: list[str]) -> list[Container]:
    return next((matches for path in paths if (matches := page.at(path))), None) or [
        page.best()
    ]
