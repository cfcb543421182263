"""Rank all documents for each of a set of query texts, through a prefix tree of their terms.

A term is a run of letters, digits and characters beyond ASCII, with A-Z in lower case. Only
terms of the queries matter, so a document is reduced to how often it has each of them. With
terms in the order of their frequency, documents of a block share paths of a tree: those
under one node agree in their most frequent terms. Each node knows how often any document
below it has a term at most, and the smallest length factor below it. The score that these
would give together is one that no document below can pass, so the search for a query goes
down the most promising branch first and leaves out every branch that stays below the
documents found already. What it leaves out can't be among the best, so results are exact.

Every task keeps the best of its documents per query, and only those are shuffled. Queries
are taken in passes of a bounded number of terms, each over all documents.

Defined cases: null texts and texts without terms match nothing and count for nothing, but
their rows do no harm. Queries that share an id are one query with the terms of all. A
document without id counts in the frequencies, and is not ranked. Rows that repeat an id are
ranked each on its own. Texts are read whole, whatever their length. Terms are known by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import span_hashes, text_blocks, words_of
from asterion.operators.ranking import top_k_per_group
from asterion.session import materialize

TOP = 50
#: A pass takes queries until they have so many terms, repeats between queries included.
PASS_TERMS = 1 << 17
#: A block has so many documents that they and the terms of a pass make about this many cells.
CELLS = 1 << 24
#: Branches with so many documents or fewer are not divided.
LEAF = 48

_GAPS = np.ones(256, bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def term_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's terms in order, as hashes."""
    for block in text_blocks(texts):
        terms = words_of(block, _GAPS)
        hashes = span_hashes(block.data, terms.starts, terms.ends, fold_case=True)
        yield from np.split(hashes, terms.bounds[1:-1])


def _passes(queries: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """The distinct terms of each query, in passes that hold a bounded number of them."""
    held, size = {}, 0
    for row in queries.groupBy("item_id").agg(F.collect_list("text").alias("texts")).toLocalIterator():
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *term_hashes(pa.array(row.texts, pa.string()))]))
        if held and size + len(terms) > PASS_TERMS:
            yield held
            held, size = {}, 0
        held[row.item_id] = terms
        size += len(terms)
    if held:
        yield held


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and those in the sorted vocabulary by place, with their counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for hashes in term_hashes(batch.column("text")):
                at = np.searchsorted(vocabulary, hashes)
                at[at == len(vocabulary)] = 0
                found, times = np.unique(at[vocabulary[at] == hashes], return_counts=True)
                sizes.append(len(hashes))
                terms.append(found.astype(np.int32))
                counts.append(times)
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(found) for found in terms]))), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, kind), *values]), pa.from_numpy_dtype(kind)))
                     for values, kind in ((terms, np.int32), (counts, np.int64))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")


@dataclass
class Tree:
    """A block of documents in the order of the tree, and its nodes.

    Node i holds the documents spans[i]; most[i] is the largest count of each term and least[i]
    the smallest length factor among them. Leaves have no children.
    """

    counts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    spans: list[tuple[int, int]]
    children: list[np.ndarray]
    most: np.ndarray
    least: np.ndarray


def grow(counts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> Tree:
    """The tree of documents whose counts have a column for each term, the most frequent term first."""
    has = counts > 0
    paths = [row.tobytes() for row in np.packbits(has, axis=1)]
    order = np.array(sorted(range(len(ids)), key=paths.__getitem__, reverse=True), np.int64)
    counts, lengths, ids, has = counts[order], lengths[order], ids[order], has[order]
    spans, children = [(0, len(ids))], [np.zeros(0, np.int64)]
    waiting = [(0, 0)]
    while waiting:
        node, column = waiting.pop()
        start, end = spans[node]
        differ = np.flatnonzero(has[start, column:] != has[end - 1, column:])[:1] if end - start > LEAF else []
        if not len(differ):
            continue
        # The path is shared up to here; branches are told apart by the next term, and documents without one stand last.
        column += int(differ[0])
        rest = has[start:end, column:]
        following = rest.argmax(axis=1)
        following = np.where(rest[np.arange(end - start), following], following, rest.shape[1])
        cuts = np.flatnonzero(np.diff(following)) + 1 + start
        low, own = start, []
        for cut, after in zip([*cuts, end], [*cuts[1:], end, end], strict=True):
            if after - low > LEAF or cut == end:  # small neighbours share a leaf
                own.append(len(spans))
                spans.append((int(low), int(cut)))
                children.append(np.zeros(0, np.int64))
                waiting.append((own[-1], column))
                low = cut
        children[node] = np.array(own)
    most = np.zeros((len(spans), counts.shape[1]), counts.dtype)
    least = np.zeros(len(spans), np.int64)
    for node in range(len(spans) - 1, -1, -1):  # children come after their parent
        below = children[node]
        start, end = spans[node]
        most[node] = most[below].max(axis=0) if len(below) else counts[start:end].max(axis=0)
        least[node] = least[below].min() if len(below) else lengths[start:end].min()
    return Tree(counts, lengths, ids, spans, children, most, least)


def scores(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each row of counts of a query's terms; it never falls with a count, nor rises with a length factor."""
    counts = counts.astype(np.int64)
    return (weights * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[:, None]))).sum(axis=1)


def descend(tree: Tree, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best scores and ids among `best` and the documents of the tree."""
    top, ids = best
    waiting = [(1 << 62, 0)]
    while waiting:
        bound, node = waiting.pop()
        needed = int(top[-1]) if len(top) == TOP else 1
        if bound < needed:
            continue
        below = tree.children[node]
        if len(below):
            bounds = scores(tree.most[np.ix_(below, terms)], tree.least[below], weights)
            worth = np.flatnonzero(bounds >= needed)
            waiting += sorted(zip(bounds[worth].tolist(), below[worth].tolist(), strict=True))
            continue
        start, end = tree.spans[node]
        found = scores(tree.counts[start:end, terms], tree.lengths[start:end], weights)
        good = np.flatnonzero(found >= needed)
        if len(good):
            top, ids = np.concatenate((top, found[good])), np.concatenate((ids, tree.ids[start:end][good]))
            order = np.lexsort((ids, -top))[:TOP]
            top, ids = top[order], ids[order]
    return top, ids


def _search(vectors: DataFrame, queries: dict[int, np.ndarray], vocabulary: np.ndarray) -> DataFrame:
    """The best documents of every task for each query of a pass."""
    totals = vectors.agg(F.count_if(F.col("size") > 0).alias("n"), F.sum("size").alias("words")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the pass
        held[row.term] = row["count"]
    by_frequency = np.argsort(-held, kind="stable")
    column = np.empty(len(vocabulary), np.int64)
    column[by_frequency] = np.arange(len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * totals.n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    terms = {item: at[held[at] > 0] for item, at in ((item, np.searchsorted(vocabulary, own)) for item, own in queries.items())}
    wanted = [(item, column[at], weights[at]) for item, at in terms.items() if len(at)]
    width, documents, words = int((held > 0).sum()), int(totals.n), int(totals.words or 0)
    rows = max(256, CELLS // max(width, 1))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for part in (batch.slice(start, rows) for start in range(0, batch.num_rows, rows)):
                found, times = part.column("terms"), part.column("counts")
                counts = np.zeros((part.num_rows, width), np.int32)
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.offsets.to_numpy()))
                counts[owner, column[found.flatten().to_numpy()]] = np.minimum(times.flatten().to_numpy(), (1 << 31) - 1)
                tree = grow(counts, 50 + 50 * part.column("size").to_numpy() * documents // words, part.column("doc_id").to_numpy())
                best = [descend(tree, own, weight, so_far) for (_, own, weight), so_far in zip(wanted, best, strict=True)]
        for (item, _, _), (top, ids) in zip(wanted, best, strict=True):
            yield pa.record_batch([pa.array([item] * len(top), pa.int64()), pa.array(ids), pa.array(top)], ["item_id", "doc_id", "score"])

    matching = vectors.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return matching.mapInArrow(searched, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query (item_id, text) its `TOP` best documents: item_id, rank from 1, doc_id and score, which is above 0."""
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for terms in _passes(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))):
        vocabulary = np.unique(np.concatenate(list(terms.values())))
        if len(vocabulary):
            found = found.union(_search(materialize(_vectors(docs, vocabulary), "term-vectors"), terms, vocabulary))
    best = top_k_per_group(found, ["item_id"], TOP, [F.desc("score"), F.asc("doc_id")])
    return best.select("item_id", "rank", "doc_id", "score")
