"""Passages that an earlier document already holds, found by blocks and removed word by word.

Every document is cut into non-overlapping blocks of half a window.  Wherever a whole window of one
document occurs in another, it covers at least one of those blocks, so looking up every rolling run
of a block's length finds all places where repeats can be: the anchors.  From an anchor the repeat is
followed to both sides, one word at a time, for all documents that share it at once: a window goes
if an earlier document has all of its words.  Windows in a row form the maximal repeats.

Texts are handled in pieces of some megabytes.  A piece says once which runs it holds, however often
it holds them, so a passage that very many documents share costs one entry a piece.  The runs go to
buckets by hash; a bucket compares the runs of all pieces and answers each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table
from tidemark.llm.words import mixed, pieces, runs_of, words_of

WINDOW = 50
PIECE_BYTES = 4 << 20  # raise this with the corpus: pieces times buckets are exchanged
BUCKET_BYTES = 16 << 20  # of text, for each bucket of runs
LAST = np.iinfo(np.int64).max
JOB = "repeated-passages"


def _packed(piece: pa.RecordBatch) -> bytes:
    """Documents as one compressed value, which is stored and shuffled in a third of their size."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(piece)
    return sink.getvalue().to_pybytes()


def _in_pieces(docs: DataFrame, piece_bytes: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for piece in pieces(batches, most=piece_bytes):
            size = pc.sum(pc.binary_length(piece["text"])).as_py() or 0
            yield pa.RecordBatch.from_pydict({"piece": [number], "size": [size], "docs": [_packed(piece)]})
            number += 1

    return docs.mapInArrow(pack, "piece long, size long, docs binary")


class _Passages:
    """The runs of words of a piece's documents."""

    def __init__(self, packed: bytes, window: int):
        self.docs = pa.ipc.open_stream(packed).read_all()
        self.ids = pc.fill_null(self.docs["id"], LAST).to_numpy()
        found = words_of(self.docs["text"].combine_chunks())
        self.first, block = found.first, (window + 1) // 2
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(found.first))
        blocks = runs_of(found.hashes, block)
        self.block_starts = self._within(block)
        self.blocks = blocks[self.block_starts]
        self.window_starts = self._within(window)
        begin, end = blocks[self.window_starts], blocks[self.window_starts + window - block]
        self.windows = mixed(begin * np.uint64(0x9E3779B97F4A7C15) + end)
        self.spread = mixed(end * np.uint64(0xD6E8FEB86659FD93) + begin)  # chooses the bucket, so that it tells windows apart as well

    def _within(self, length: int) -> np.ndarray:
        """Words that begin a run of ``length`` words in their document."""
        n = max(0, len(self.owner) - length + 1)
        return np.flatnonzero(self.owner[:n] == self.owner[len(self.owner) - n :])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each bucket with its part of the columns; all are sorted by bucket."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1.0)) if len(bucket) else []
    for start, end in zip(cuts, [*cuts[1:], len(bucket)]):
        yield int(bucket[start]), *[c[start:end] for c in columns]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "piece": pa.int64()}
    columns = zip(*rows) if rows else [[] for _ in names]
    values = [[v.tobytes() if isinstance(v, np.ndarray) else v for v in c] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(n, pa.binary())) for v, n in zip(values, names)], names)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), kind) for v in column]


def _anchors(packed: DataFrame, window: int, buckets: int) -> DataFrame:
    """For each piece, the runs of a block's length that are a block somewhere and occur in several documents.

    Within a bucket runs are known by 32 bits.  A chance match only adds an anchor, which the
    comparison of whole windows then rejects.
    """
    names = ["bucket", "piece", "runs", "blocks", "shared"]
    block = (window + 1) // 2

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, docs in zip(batch["piece"].to_pylist(), batch["docs"]):
                held = _Passages(docs.as_buffer(), window)
                key = _bucket(held.blocks, buckets) << np.uint64(32) | held.blocks & np.uint64(0xFFFFFFFF)
                owner = held.owner[held.block_starts]
                aligned = (held.block_starts - held.first[owner]) % block == 0
                order = np.argsort(key, kind="stable")  # documents stay in order within a key
                key, owner, aligned = key[order], owner[order], aligned[order]
                starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
                if not len(starts):
                    continue
                ends = np.append(starts[1:], len(key)) - 1
                is_block, shared = np.logical_or.reduceat(aligned, starts), owner[starts] != owner[ends]
                runs, key = key[starts].astype(np.uint32), key[starts]
                parts = _by_bucket(key >> np.uint64(32), runs, is_block, shared)
                yield _batch([(b, piece, r, r[i], r[s]) for b, r, i, s in parts], names)

    def compare(key: tuple, bucket: pa.Table) -> pa.Table:
        runs = _arrays(bucket["runs"], np.uint32)
        held = np.sort(np.concatenate(runs))
        several = np.concatenate([held[1:][held[1:] == held[:-1]], *_arrays(bucket["shared"], np.uint32)])
        anchors = np.intersect1d(several, np.concatenate(_arrays(bucket["blocks"], np.uint32)))
        found = ((piece, key[0].as_py(), np.intersect1d(r, anchors, assume_unique=True)) for piece, r in zip(bucket["piece"].to_pylist(), runs))
        return pa.Table.from_batches([_batch([f for f in found if len(f[2])], ["piece", "bucket", "runs"])])

    announced = packed.select("piece", "docs").mapInArrow(announce, "bucket int, piece long, runs binary, blocks binary, shared binary")
    return announced.groupBy("bucket").applyInArrow(compare, "piece long, bucket int, runs binary")


def _later_windows(packed: DataFrame, anchors: DataFrame, window: int, buckets: int) -> DataFrame:
    """For each piece, the windows around its anchors that a document before all of its own has."""
    block = (window + 1) // 2

    def follow(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(docs) and len(anchors):
            held = _Passages(docs["docs"][0].as_buffer(), window)
            known = np.concatenate([r | np.uint64(b << 32) for b, r in zip(anchors["bucket"].to_pylist(), _arrays(anchors["runs"], np.uint32))])
            is_anchor = np.zeros(len(held.owner) + 1, np.int64)
            is_anchor[held.block_starts + 1] = np.isin(_bucket(held.blocks, buckets) << np.uint64(32) | held.blocks & np.uint64(0xFFFFFFFF), known)
            upto = np.cumsum(is_anchor)
            near = upto[held.window_starts + window - block + 1] > upto[held.window_starts]
            windows, bucket = held.windows[near], _bucket(held.spread[near], buckets)
            ids = held.ids[held.owner[held.window_starts[near]]]
            order = np.lexsort((ids, windows, bucket))
            windows, bucket, ids = windows[order], bucket[order], ids[order]
            new = np.ones(len(order), bool)
            new[1:] = (windows[1:] != windows[:-1]) | (bucket[1:] != bucket[:-1])
            rows = [(b, docs["piece"][0].as_py(), w, i) for b, w, i in _by_bucket(bucket[new], windows[new], ids[new])]
        return pa.Table.from_batches([_batch(rows, ["bucket", "piece", "windows", "ids"])])

    def compare(bucket: pa.Table) -> pa.Table:
        windows, ids = _arrays(bucket["windows"], np.uint64), _arrays(bucket["ids"], np.int64)
        every, firsts = np.concatenate(windows), np.concatenate(ids)
        order = np.lexsort((firsts, every))
        every, firsts = every[order], firsts[order]
        new = np.diff(every, prepend=~every[:1]) != 0
        every, firsts = every[new], firsts[new]
        later = ((piece, w[firsts[np.searchsorted(every, w)] < i]) for piece, w, i in zip(bucket["piece"].to_pylist(), windows, ids))
        return pa.Table.from_batches([_batch([f for f in later if len(f[1])], ["piece", "windows"])])

    asked = packed.select("piece", "docs").groupBy("piece").cogroup(anchors.groupBy("piece"))
    followed = asked.applyInArrow(follow, "bucket int, piece long, windows binary, ids binary")
    return followed.groupBy("bucket").applyInArrow(compare, "piece long, windows binary")


def _without(docs: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """A piece's documents without the words of windows that an earlier document has."""
    held = _Passages(docs["docs"][0].as_buffer(), window)
    ids = held.ids[held.owner[held.window_starts]]
    order = np.lexsort((ids, held.windows))
    begins = np.diff(held.windows[order], prepend=~held.windows[order][:1]) != 0
    earliest = np.empty_like(ids)
    earliest[order] = ids[order][begins][np.cumsum(begins) - 1]
    repeated = earliest < ids
    if len(later):
        repeated |= np.isin(held.windows, np.concatenate(_arrays(later["windows"], np.uint64)))
    edges = np.zeros(len(held.owner) + 1, np.int64)
    edges[held.window_starts[repeated]] += 1
    edges[held.window_starts[repeated] + window] -= 1
    stays = np.cumsum(edges)[:-1] == 0
    texts, removed = [], []
    for text, start, end in zip(held.docs["text"].cast(pa.binary()).to_pylist(), held.first, held.first[1:]):
        words, own = (text or b"").split(), stays[start:end]  # bytes split at exactly the six blanks
        texts.append(b" ".join(words if own.all() else [words[i] for i in np.flatnonzero(own)]))
        removed.append(len(words) - int(own.sum()))
    columns = [held.docs["id"].combine_chunks(), pa.array(np.diff(held.first)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.Table.from_arrays(columns, ["id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Remove every word inside a run of ``window`` words that a document with a smaller id also has.

    Returns the id, ``n_words``, ``n_removed`` and ``text``, the words that stay with one space between.
    Runs are compared as the documents came, not as they are left.  Ids are integers; rows without one
    count as the last.  Rows that share an id are not earlier than each other, so both stay.  Null and
    empty texts have no words and come back empty.  Other columns of ``docs`` take no part.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    packed = kept(_in_pieces(chosen, piece_bytes), JOB)
    buckets = 1 + (packed.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    anchors = _anchors(packed, window, buckets)
    later = _later_windows(packed, anchors, window, buckets)

    def remove(docs: pa.Table, later: pa.Table) -> pa.Table:
        return _without(docs, later, window)

    cleaned = packed.select("piece", "docs").groupBy("piece").cogroup(later.groupBy("piece"))
    result = cleaned.applyInArrow(remove, "id long, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_column)


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages: words before, words removed, and a digest of the rest."""
    cleaned = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
