"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Each block-level subtree is hashed, Spark counts the pages per host that contain each hash, and
frequent subtrees are removed as the site template. Frequency alone misses boilerplate that varies
between pages, such as user comments, and does not work for hosts with only one or two pages, so
content that the page's markup places outside the article is removed as well.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.execution import materialize
from shoptrail.llm.batches import sizes_to_offsets, rows_to_batches, split_batches
from shoptrail.llm.outline import Outline, Subtree
from shoptrail.llm.tables import materialize_lookup
from shoptrail.llm.url_filter import url_host

# Tags and id, class or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies search share
    sidebar social sponsor sponsored subscribe widget""".split()
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_SUBTREE_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string(), "digest": pa.int64(), "pages": pa.int64()}
)


@dataclass(frozen=True)
class TemplateRule:
    """Page frequency thresholds for classifying a subtree as part of a host's template.

    A subtree qualifies if it occurs on at least ``fixed_share`` of the host's pages. Rotating
    content, such as one of several ads, needs only ``rotating_share``; paragraphs and headings are
    exempt because they may be quotations. Both cases require ``min_pages``. Inside a marked-up
    article only ``fixed_share`` applies, and ``min_pages_in_article`` is required.
    """

    min_pages: int = 3
    min_pages_in_article: int = 8
    fixed_share: float = 0.8
    rotating_share: float = 0.01


def _subtree_mask(subtrees: Iterable[Subtree], num_runs: int) -> np.ndarray:
    """Return a boolean mask of the text runs covered by any of the subtrees."""
    depth_change = np.zeros(num_runs + 1, int)
    for subtree in subtrees:
        depth_change[subtree.first] += 1
        depth_change[subtree.end] -= 1
    return depth_change.cumsum()[:-1] > 0


def _classify_runs_by_markup(
    page: Outline, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the candidate main-text runs and the subset marked up as the article.

    An element containing the headline and most of the text is treated as a wrapper rather than
    boilerplate, regardless of its tag or labels.
    """
    offsets = sizes_to_offsets(sizes)
    landmarks = [subtree for subtree in page.subtrees if subtree.tag in ("h1", "main")]
    in_article = _subtree_mask(
        (node for node in page.subtrees if node.tag == "article"), len(sizes)
    )

    def is_boilerplate(node: Subtree) -> bool:
        markers = {
            word.lower() for word in _LABEL_WORD.findall(node.labels)
        } & _BOILERPLATE_KEYWORDS
        markers |= {node.tag} & _BOILERPLATE_TAGS
        is_article_header = markers == {"header"} and in_article[node.first]
        if not markers or is_article_header or node.tag in ("html", "body"):
            return False
        has_most_text = 2 * (offsets[node.end] - offsets[node.first]) > offsets[-1]
        return not (
            has_most_text
            and any(node.first <= landmark.first < node.end for landmark in landmarks)
        )

    allowed = ~_subtree_mask(filter(is_boilerplate, page.subtrees), len(sizes))
    in_main = _subtree_mask(
        (node for node in page.subtrees if node.tag == "main"), len(sizes)
    )
    for mask in (allowed & in_article, allowed & in_main):
        if sizes[mask].any():
            return mask, mask
    return allowed, np.zeros(len(sizes), bool)


def _extract_page_text(
    html: str, counts: Mapping[int, int], host_pages: int, rule: TemplateRule
) -> tuple[str, int]:
    """Return a page's main text and the number of template characters removed.

    Duplicated articles also recur across pages. To avoid removing the article itself, rotating
    subtrees are removed only if over half of the text remains, and fixed ones only if some remains.
    """
    page = Outline(html)
    sizes = np.array([len(run.strip()) for run in page.runs], int)
    allowed, in_article = _classify_runs_by_markup(page, sizes)
    article_offsets = sizes_to_offsets(sizes * in_article)

    fixed, rotating = [], []
    for node in page.subtrees:
        if node.is_block and (page_count := counts.get(node.digest)):
            has_article_text = article_offsets[node.end] > article_offsets[node.first]
            if page_count >= rule.fixed_share * host_pages:
                if page_count >= rule.min_pages_in_article or not has_article_text:
                    fixed.append(node)
            elif not has_article_text and not re.fullmatch(
                r"p|h\d|pre|blockquote", node.tag
            ):
                rotating.append(node)

    template = np.zeros(len(sizes), bool)
    for nodes, min_retained_share in ((fixed, 0), (rotating, 0.5)):
        expanded = template | _subtree_mask(nodes, len(sizes))
        if (
            sizes[allowed & ~expanded].sum()
            > min_retained_share * sizes[allowed & ~template].sum()
        ):
            template = expanded
    output_runs = (
        run if keep else " " * run.isspace()
        for run, keep in zip(page.runs, allowed & ~template)
    )
    return " ".join("".join(output_runs).split()), int(sizes[template].sum())


def _count_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        counts = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            counts.update(
                {
                    (host, node.digest)
                    for node in Outline(html).subtrees
                    if node.is_block
                }
            )
        yield from rows_to_batches(
            ((*key, page_count) for key, page_count in counts.items()),
            _SUBTREE_COUNTS_SCHEMA,
        )


def _host_templates(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Find each host's recurring subtrees and page counts as ``host, host_pages, digests, counts``.

    Regardless of a host's page count, the array length is bounded by its mean number of subtrees
    per page divided by ``rotating_share``.
    """
    pages = pages.where(col("host") != "").select("host", "html")
    totals = materialize(
        pages.groupBy("host").agg(count("*").alias("host_pages")), "host-sizes"
    )
    counts = pages.mapInArrow(
        _count_subtrees, from_arrow_schema(_SUBTREE_COUNTS_SCHEMA)
    )
    counts = counts.groupBy("host", "digest").agg(F.sum("pages").alias("pages"))
    recurring = counts.where(col("pages") >= rule.min_pages).join(totals, "host")
    recurring = recurring.where(col("pages") >= rule.rotating_share * col("host_pages"))
    templates = recurring.groupBy("host", "host_pages").agg(
        collect_list(struct("digest", "pages")).alias("subtrees")
    )
    return templates.selectExpr(
        "host", "host_pages", "subtrees.digest AS digests", "subtrees.pages AS counts"
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract ``page_id, url, text, n_chars, template_chars`` from each ``page_id, url, html`` row.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    ``template_chars`` counts the characters removed as template. Pages are parsed twice rather than
    materialized, and are shuffled only if the combined host templates are too large to broadcast.

    Null or empty HTML yields empty text. Pages without a host have no template. Duplicate rows
    count as separate pages, and each produces an output row.
    """
    html = make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    pages = pages.select(
        "page_id", "url", url_host("url").alias("host"), html.alias("html")
    )
    row_bytes = octet_length("host") + 16 * size("digests") + 64
    templates = materialize_lookup(
        _host_templates(pages, rule), "site-templates", row_bytes
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", 2**23):
            results, counts = [], {}
            for row, page in enumerate(
                batch.select(["host", "html", "host_pages"]).to_pylist()
            ):
                if (host := page["host"]) not in counts:
                    arrays = (
                        batch[name].slice(row, 1).flatten()
                        for name in ("digests", "counts")
                    )
                    counts[host] = dict(
                        zip(*(values.to_numpy().tolist() for values in arrays))
                    )
                results.append(
                    _extract_page_text(
                        page["html"], counts[host], page["host_pages"], rule
                    )
                )
            texts, template_chars = map(pa.array, zip(*results))
            batch = batch.select(["page_id", "url"]).append_column("text", texts)
            yield batch.append_column("template_chars", template_chars)

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text STRING, template_chars BIGINT"
    extracted = pages.join(templates, "host", "left").mapInArrow(extract, schema)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")
