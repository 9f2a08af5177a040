"""Extract the main text of web pages using per-host consensus on the content container.

Each page votes for the generalized path of its top-scoring container. A host's consensus paths then
apply to all its pages, which handles pages where boilerplate outscores a short article.
Votes are partially aggregated before the shuffle, so large hosts do not cause skew.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm.frames import null_safe_join, unique_column_name, with_arrow_columns
from planwright.llm.page import Page
from planwright.llm.text import url_host
from planwright.operators.joins import lookup_join
from planwright.sources.scratch import materialize


def select_consensus_paths(pages: DataFrame, min_vote_percent: int = 10) -> DataFrame:
    """Return the ``paths`` with at least ``min_vote_percent`` of the votes per ``host``.

    Paths are sorted by votes, then total score, then path, all descending. Pages without a host
    or a container do not vote. Duplicate rows each count as a vote.
    """

    def compute_votes(htmls: pa.Array) -> tuple:
        votes = [
            (page.best_path(), page.scores) for page in map(Page, htmls.to_pylist())
        ]
        return [path for path, _ in votes], [
            int(scores.get(path, 0)) for path, scores in votes
        ]

    host_pages = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        F.col("host") != ""
    )
    vote_counts = materialize(
        with_arrow_columns(
            host_pages,
            [F.col("html")],
            "path string, score long",
            compute_votes,
            drop=["html"],
        )
        .filter(F.col("path") != "")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "score", "path")), asc=False)
    return (
        lookup_join(vote_counts, host_totals, ["host"])
        .filter(100 * F.col("votes") >= max(min_vote_percent, 1) * F.col("turnout"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Replace ``html`` with ``text``, ``n_chars``, ``content_path`` and ``by_consensus``.

    ``consensus_paths`` defaults to ``select_consensus_paths(pages)``. Each page uses the top-ranked
    consensus path it contains, falling back to its own top-scoring container if there is none
    (e.g. for a null URL). Blocks are separated by a blank line, and whitespace within a block,
    including line break tags, collapses to a single space. Null HTML and pages with no extractable
    content produce empty text.
    """

    def extract_batch(htmls: pa.Array, candidates: pa.Array) -> tuple:
        results = []
        for page, paths in zip(map(Page, htmls.to_pylist()), candidates.to_pylist()):
            matched_path = next(
                (path for path in paths or [] if path in page.scores), None
            )
            text = page.text(path := matched_path or page.best_path())
            results.append((text, len(text), path, matched_path is not None))
        return tuple(zip(*results))

    paths_col = unique_column_name(pages)
    consensus_paths = (
        select_consensus_paths(pages) if consensus_paths is None else consensus_paths
    )
    with_paths = null_safe_join(
        pages,
        [url_host(F.col("url"))],
        consensus_paths.select("host", F.col("paths").alias(paths_col)),
    )
    schema = "text string, n_chars long, content_path string, by_consensus boolean"
    return with_arrow_columns(
        with_paths,
        [F.col("html"), F.col(paths_col)],
        schema,
        extract_batch,
        drop=["html", paths_col],
    )
