"""Near-duplicate documents by HyperMinHash sketches of word shingles.

Each document's set of shingle hashes fills ``REGISTERS`` buckets.  A bucket keeps its smallest hash
as the count of leading zeros and a few mantissa bits, 16 bits in all.  Documents whose registers
agree on a whole band become candidates; the share of agreeing registers, corrected for chance
collisions, estimates the similarity, with an allowance that grows as sets get smaller; the full sets
decide.  Before them stands a parity sketch: bits that differ are never more than the shingles that
differ, so it rules pairs out without error.

Copies with equal sets are one class from the start, so only one of them is compared.  Candidates
are first compared with the first document of their bucket, which settles groups of near copies at
a cost that grows with their size and not its square.  Only documents of a bucket that are then
still in different groups are compared with each other.  Where a bucket holds many of those, as texts
that share a common phrase do, they must also have one of their rarest shingles in common, which two
similar sets always have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import kept, read_table
from tidemark.llm.words import mixed, pieces, runs_of, words_of

REGISTERS = 256
MANTISSA_BITS = 10
BANDS, BAND_REGISTERS = 42, 6  # misses a pair of similarity 0.8 three times in a million
PARITY_BITS = 2048
SLACK = 0.13  # allowed error of an estimate at 0.8, five standard errors if all registers have a hash of their own
CROWD = 32  # documents in one bucket that are still compared pair by pair
TALLIES = 1 << 18  # counters that tell common shingles from rare ones

_PROBES = np.random.default_rng(77).integers(0, REGISTERS, (4096, REGISTERS))


def _shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle."""
    return np.unique(runs_of(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def _registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket the smallest hash as 1 + leading zeros and mantissa; 0 where the bucket is empty.

    The hashes are sorted, so the first of each bucket is its smallest.
    """
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    mantissa, exponent = np.frexp(((shingles[first] << np.uint64(8)) >> np.uint64(11)).astype(np.float64))
    registers = np.zeros(REGISTERS, np.uint16)
    fraction = np.maximum((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1), 0)
    registers[bucket[first]] = 1 + (53 - exponent) * 2**MANTISSA_BITS + fraction.astype(np.int64)
    return registers


def _filled(registers: np.ndarray) -> np.ndarray:
    """Fill empty registers from others that a fixed random sequence names.

    Two sets then agree on any register with the probability of their similarity, also when they
    have fewer shingles than there are registers.
    """
    filled = registers.copy()
    open_rows = np.flatnonzero((registers == 0).any(1) & (registers != 0).any(1))
    for probe in np.concatenate([_PROBES, np.arange(REGISTERS)[:, None] * np.ones(REGISTERS, int)]):
        if not len(open_rows):
            break
        rows = filled[open_rows]
        rows = np.where(rows == 0, registers[open_rows][:, probe], rows)
        filled[open_rows] = rows
        open_rows = open_rows[(rows == 0).any(1)]
    return filled


def _bands(filled: np.ndarray) -> np.ndarray:
    used = filled[:, : BANDS * BAND_REGISTERS].astype(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(BAND_REGISTERS):
        total = mixed(total ^ used[:, :, i])
    return total.view(np.int64)


def _bits(filled: np.ndarray) -> np.ndarray:
    """Two mantissa bits of every register, as 8 integers: the first bits, then the second bits."""
    planes = [np.packbits((filled >> np.uint16(i)) & 1 == 1, axis=1).view(np.int64) for i in (0, 1)]
    return np.concatenate(planes, axis=1)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` bits, whether an odd number of shingles falls on it."""
    counts = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts % 2 == 1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """For each id: size and digest of its shingle set, band keys and comparison bits.

    Documents without a word have no bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = words_of(piece["text"], fold_case=True)
            sets = [_shingles(found.hashes[a:b], words) for a, b in zip(found.first, found.first[1:])]
            filled = _filled(np.stack([_registers(s) for s in sets]))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            columns = [piece["id"], pa.array([len(s) for s in sets]), pa.array(digests), _lists(_bands(filled)), _lists(_bits(filled)), _lists(np.stack([_parity(s) for s in sets]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "bands", "bits", "parity"])

    return docs.mapInArrow(sketch, f"id {_id_type(docs)}, n_shingles long, digest binary, bands array<long>, bits array<long>, parity array<long>")


def _id_type(docs: DataFrame) -> str:
    return docs.schema["id"].dataType.simpleString()


def _estimate(a: str, b: str) -> Column:
    """Similarity from the share of equal registers; a quarter of unequal ones agree on two bits by chance."""
    part = lambda side, i: F.col(f"{side}.bits")[i]
    unequal = sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i)).bitwiseOR(part(a, i + 4).bitwiseXOR(part(b, i + 4)))) for i in range(4)), F.lit(0))
    return 1 - unequal / REGISTERS / 0.75


def _allowance(shingles: Column) -> Column:
    """Five standard errors of the estimate for sets of so many shingles.

    With a share ``f`` of the registers filled by the set itself and the others borrowed from those,
    the variance is ``1 / f + 1 - f`` times that of independent registers.
    """
    filled = 1 - F.exp(-shingles / REGISTERS)
    return SLACK * F.sqrt(1 / filled + 1 - filled)


def _possible(a: str, b: str, percent: int) -> Column:
    """False only if the sets differ in too many shingles to be similar enough."""
    differing = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    kind = sets.schema["id"].dataType.simpleString()
    return joined.select("a", "b", "left", "right").mapInArrow(confirm, f"a {kind}, b {kind}")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = words_of(piece["text"], fold_case=True)
            sets = [_shingles(found.hashes[a:b], words).tobytes() for a, b in zip(found.first, found.first[1:])]
            yield pa.RecordBatch.from_arrays([piece["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(collect, f"id {_id_type(docs)}, shingles binary")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """For each set its rarest shingles, so many that sets similar enough have one in common.

    A set shares at least ``percent`` of its shingles with any set that similar.  In one order of all
    shingles, the first of those it shares is therefore among its first ones, one more than it may lack;
    the same holds for the other set.  Any order will do; the rarest come first by a table of counters
    of fixed size, so that common phrases bring no texts together.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TALLIES, np.int64)
        for batch in batches:
            shingles = np.concatenate([np.frombuffer(held.as_buffer(), np.uint64) for held in batch["shingles"]])
            counts += np.bincount((shingles % TALLIES).astype(np.int64), minlength=TALLIES)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    rows = sets.select("shingles").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(TALLIES, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for held in batch["shingles"]:
                shingles = np.frombuffer(held.as_buffer(), np.uint64)
                most = len(shingles) - -(-percent * len(shingles) // 100) + 1
                chosen.append(shingles[np.lexsort((shingles, counts[(shingles % TALLIES).astype(np.int64)]))[:most]].view(np.int64))
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([*chosen, np.empty(0, np.int64)]))], ["id", "rare"])

    return sets.select("id", "shingles").mapInArrow(choose, f"id {_id_type(sets)}, rare long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent``.

    Returns the id, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (true for
    that one).  A-Z count as a-z.  Documents without words are alone in their group; rows that share
    an id share a group.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    sketched = kept(sketches(docs, words), "near-duplicates")
    classes = kept(sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first")), "near-duplicates")
    firsts = sketched.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = kept(banded.join(shared, "band").select("band", "id", "leader"), "near-duplicates")
    ids = members.select("id").distinct()
    sets = kept(_full_sets(docs.join(ids, "id", "left_semi").dropDuplicates(["id"]), words), "near-duplicates")
    bits = kept(firsts.join(ids, "id", "left_semi").select("id", "n_shingles", "bits", "parity"), "near-duplicates")

    allowed = percent / 100 - _allowance(F.least("x.n_shingles", "y.n_shingles"))
    alike = _possible("x", "y", percent) & (_estimate("x", "y") >= allowed)
    led = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    close = led.join(bits.alias("x"), F.col("a") == F.col("x.id")).join(bits.alias("y"), (F.col("b") == F.col("y.id")) & alike)
    links = kept(_confirmed(close.select("a", "b"), sets, percent), "near-duplicates")

    grouped = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id")).drop("leader")
    spread = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    rest = kept(grouped.join(spread.where("low < high").select("band", "n"), "band"), "near-duplicates")
    crowded = rest.where(F.col("n") > CROWD).select("id", "component").distinct()
    rare = rare_shingles(sets.join(crowded, "id", "left_semi"), percent).join(crowded, "id").withColumnRenamed("rare", "key")
    keyed = kept(rest.where(F.col("n") <= CROWD).select("id", "component", F.col("band").alias("key")).union(rare.select("id", "component", "key")).join(bits, "id"), "near-duplicates")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    across = keyed.alias("x").join(keyed.alias("y"), apart & alike).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    found = components(links.union(_confirmed(across, sets, percent)))

    groups = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    result = sketched.select("id", "n_shingles", "digest").join(groups, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
