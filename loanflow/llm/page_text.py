"""The main text of web pages, found by comparing pages of one site.

What surrounds the articles of a site repeats from page to page.  The pages of a
host are ordered by the path of their URL, and each is compared with the pages
next to it: their text lines are aligned by a longest common subsequence, and
the lines that both have are deleted.  Markup decides the rest: lines inside a
marked article stay, as a neighbour may hold the same article, and what is
marked as a menu, an advert, a comment and the like goes, even where it differs.

Only digests of lines are ordered and compared.  A busy host is split into
ranges of its paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.arrow import list_column
from loanflow.llm.html_lines import ARTICLE, CHROME, page_lines
from loanflow.llm.ordering import in_ranges, scratch
from loanflow.operators.sequence import sequence_within

PAGE = ["_id", "_page"]  # the page_id, and a digest of url and html


def _common_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``, 64 lines of ``b`` at a step."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    every = (1 << len(b)) - 1
    free = every
    for x in a:
        hit = free & places.get(x, 0)
        free = ((free + hit) | (free - hit)) & every
    bits = np.unpackbits(np.frombuffer(free.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both lists.  Memory grows with their length, not with its square."""
    low, out, tail = 0, [], []
    while low < min(len(a), len(b)) and a[low] == b[low]:
        out.append((low, low))
        low += 1
    i, j = len(a), len(b)
    while min(i, j) > low and a[i - 1] == b[j - 1]:
        i, j = i - 1, j - 1
        tail.append((i, j))
    a, b = a[low:i], b[low:j]
    if len(a) == 1 and a[0] in b:
        out.append((low, low + b.index(a[0])))
    elif len(a) > 1 and b:
        half = len(a) // 2
        cut = int(np.argmax(_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]))
        out += [(low + x, low + y) for x, y in common_lines(a[:half], b[:cut])]
        out += [(low + half + x, low + cut + y) for x, y in common_lines(a[half:], b[cut:])]
    return out + tail[::-1]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with a digest of each line instead of their html."""
    for batch in batches:
        lines = [np.array([xxhash.xxh3_64_intdigest(text) for text, _ in page_lines(page)], np.uint64) for page in batch["html"].to_pylist()]
        columns = {name: batch[name] for name in batch.schema.names if name != "html"}
        yield pa.RecordBatch.from_pydict(columns | {"lines": list_column([x.view(np.int64) for x in lines], pa.int64())})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and the next one, two rows: a page and its lines that the other has too.

    A page all of whose lines are in the other is a copy, which says nothing about its surroundings.
    """
    for batch in batches:
        ids, pages, shared = [], [], []
        for r in batch.to_pylist():
            both = common_lines(r["lines"], r["next"]["lines"])
            for side, page in enumerate((r, r["next"])):
                ids.append(page["_id"])
                pages.append(page["_page"])
                shared.append(np.array([x[side] for x in both] if len(both) < len(page["lines"]) else [], np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pages, pa.int64()), list_column(shared, pa.int32())], [*PAGE, "shared"])


def shared_lines(pages: DataFrame) -> DataFrame:
    """``_id, _page, shared``: the places of the lines that each page has in common with its neighbours by URL."""
    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1)
    slim = pages.select(*PAGE, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "html")
    lines = slim.mapInArrow(_digests, "_id long, _page long, host string, path string, lines array<long>").dropDuplicates(PAGE)
    order = ["path", *PAGE]
    ranges = in_ranges(lines, ["host", *order], scratch(pages, "page_lines"))
    pairs = sequence_within(ranges, ["host"], order, F.col("range"), carry=("lines",)).where(F.col("next").isNotNull())
    return pairs.select(*PAGE, "lines", "next").mapInArrow(_shared, "_id long, _page long, shared array<int>").groupBy(*PAGE).agg(
        F.flatten(F.collect_list("shared")).alias("shared"))


def article_text(page: str | None, shared: list[int] | None) -> str:
    """The lines of the article, joined by line feeds; ``shared`` are the places of lines that neighbouring pages have too."""
    lines = page_lines(page)
    marked = any(place == ARTICLE for _, place in lines)
    deleted = set(shared or ())
    return "\n".join(text for i, (text, place) in enumerate(lines) if (place == ARTICLE if marked else place != CHROME and i not in deleted))


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(page, shared) for page, shared in zip(batch["html"].to_pylist(), batch["shared"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, whole and in page order.

    Null and empty pages, and pages without text, give an empty text.  Pages
    without a URL are neighbours of each other.  Repeated rows stay and get the
    same text.  A host's only page is compared with none.
    """
    keyed = pages.select("page_id", "url", "html", F.coalesce(F.col("page_id").cast("bigint"), F.lit(0)).alias("_id"), F.xxhash64("url", "html").alias("_page"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return keyed.join(shared_lines(keyed), PAGE, "left").select("page_id", "url", "html", "shared").mapInArrow(
        _articles, f"page_id {kind}, url string, text string, n_chars long")
