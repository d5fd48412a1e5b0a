"""Group near-duplicate documents by weighted MinHash.

A document is a set of five-word shingles, weighted by how often they occur
and how rare their words are (TF-IDF).  Improved consistent weighted sampling
draws the same samples from similar sets; documents that agree in all samples
of a band are compared by their exact weighted Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.anchors import run_hashes
from tidemark.llm.storage import named, stored
from tidemark.llm.words import Words, find_words, mix, slices, text_bytes

SHINGLE = 5
BANDS, ROWS = 9, 3
COUNTERS = 1 << 16   # words share document-frequency counters by hash
DRAWS = 1 << 16      # random draws of each sample, chosen by a shingle's hash
COUNTER_SHIFT = np.uint64(48)
COLUMNS_AT_ONCE = 2048
MARKS = 1 << 25     # bits that tell which ids may be in a table


def word_frequencies(docs: DataFrame, clean: np.ndarray | None = None) -> np.ndarray:
    """In how many documents each counter's words occur; the last entry counts documents.

    ``clean`` may map each byte to another before words are told apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS + 1, np.int64)
        for batch in batches:
            for some in slices(batch, "text"):
                data, bounds = text_bytes(some["text"])
                words = find_words(data if clean is None else clean[data], bounds)
                pairs = np.unique(words.row * COUNTERS + (words.hash >> COUNTER_SHIFT).astype(np.int64))
                total[:COUNTERS] += np.bincount(pairs % COUNTERS, minlength=COUNTERS)
                total[COUNTERS] += some.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["counter", "docs"])

    out = np.zeros(COUNTERS + 1)
    for r in docs.select("text").mapInArrow(count, "counter long, docs long").groupBy("counter").sum("docs").collect():
        out[r[0]] = r[1]
    return out


def rarities(frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each counter, at least 0.1."""
    return np.log((frequencies[COUNTERS] + 1) / (frequencies[:COUNTERS] + 1)) + 0.1


def weighted_shingles(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of each different shingle, by text and hash.

    A text of fewer than five words has one shingle of all its words.
    """
    counts = np.diff(words.first)
    idf = np.append(0, np.cumsum(rarity[(words.hash >> COUNTER_SHIFT).astype(np.int64)]))
    runs = run_hashes(words.hash, SHINGLE) if len(words.hash) >= SHINGLE else np.empty(0, np.uint64)
    start = np.flatnonzero(np.arange(len(words.row)) + SHINGLE <= words.first[1:][words.row])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([run_hashes(words.hash[words.first[i]:words.first[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
    row = np.append(words.row[start], short)
    key = mix(np.append(runs[start], whole))
    weight = np.append(idf[start + SHINGLE] - idf[start], idf[words.first[short + 1]] - idf[words.first[short]])
    order = np.lexsort((key, row))
    row, key, weight = row[order], key[order], weight[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))) if len(row) else order
    total = np.add.reduceat(weight, first) if len(row) else weight
    return row[first], key[first], total


def _draws(sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of one sample: r and ln c from Gamma(2, 1), and beta."""
    rng = np.random.default_rng(1000 + sample)
    return (rng.gamma(2, 1, DRAWS).astype(np.float32), np.log(rng.gamma(2, 1, DRAWS)).astype(np.float32),
            rng.random(DRAWS, dtype=np.float32))


def band_keys(row: np.ndarray, key: np.ndarray, weight: np.ndarray, draws: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Texts with shingles, and a hash of their samples for each band."""
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(row)))
    log_weight = np.log(weight).astype(np.float32)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for k, (r, log_c, beta) in enumerate(draws if len(row) else []):
        draw = (key * np.uint64(2 * k + 0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
        own_r = r[draw]
        step = np.floor(log_weight / own_r + beta[draw])
        rank = log_c[draw] - own_r * (step - beta[draw] + 1)
        least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        hits = np.flatnonzero(rank == least)
        chosen = hits[np.searchsorted(hits, starts)]  # ties go to the smaller hash
        sample = mix(key[chosen] + mix(step[chosen].astype(np.int64).astype(np.uint64)))
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + sample + np.uint64(k))
    return row[starts], bands


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of (hashes, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def link_apart(ids: np.ndarray, label: np.ndarray, ours: np.ndarray, others: np.ndarray,
               shingles: tuple[np.ndarray, np.ndarray, np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links of at least ``least`` between ``ours`` and ``others`` that connect different labels.

    Rather than all links, just enough to connect what any link connects.  As
    ``min(a, b) <= sqrt(a * b)``, a matrix product bounds every overlap from
    above, and only pairs that may be alike enough are compared exactly.
    """
    row, key, weight = shingles
    bounds = np.searchsorted(row, np.arange(len(ids) + 1))
    total = np.bincount(row, weight, len(ids))
    _, column, texts = np.unique(key, return_inverse=True, return_counts=True)
    common = texts[column] > 1
    # A text is like no other one here if too much of it is its own.
    may = np.bincount(row[common], weight[common], len(ids)) >= least * total * (1 - 1e-6)
    ours, others = ours[may[ours]], others[may[others]]
    use = np.flatnonzero(common & may[row])
    _, column = np.unique(column[use], return_inverse=True)
    order = np.argsort(column, kind="stable")
    use, column = use[order], column[order]
    overlap = np.zeros((len(ours), len(others)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        roots = np.zeros((len(ids), COLUMNS_AT_ONCE), np.float32)
        roots[row[use[a:b]], column[a:b] - start] = np.sqrt(weight[use[a:b]])
        overlap += roots[ours] @ roots[others].T
    likely = overlap * (1 + least) >= (least - 1e-3) * (total[ours][:, None] + total[others])
    likely &= label[ours][:, None] != label[others]
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            x = above[x]
        return x

    found = []
    for i, j in zip(*(x.tolist() for x in np.nonzero(likely))):
        i, j = int(ours[i]), int(others[j])
        a, b = top(int(label[i])), top(int(label[j]))
        if a != b and similarity(*((key[bounds[k]:bounds[k + 1]], weight[bounds[k]:bounds[k + 1]]) for k in (i, j))) >= least:
            above[max(a, b)] = min(a, b)
            found.append((int(ids[i]), int(ids[j])))
    return found


def likely_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every ``id`` of a table passes, and few other ids do.

    Rows that fail it need not be shuffled for a join with that table.  It takes
    ``MARKS`` bits at most, whatever the number of ids; the fuller they are, the
    more other ids pass.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MARKS))

    at = place(F.col("id")) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(at).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for chunk, bits in zip(rows["chunk"].to_pylist(), rows["bits"].to_pylist()):
        marks[chunk - 1] = np.frombuffer(bits, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(marks.ravel())

    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    test = F.arrow_udf(marked, "boolean")
    return lambda column: test(place(column))


def connected(links: DataFrame) -> DataFrame:
    """``id, label``: the smallest id that each end of the links ``a, b`` is linked to."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
                    .withColumnRenamed("a", "id"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # Jump on to the label's own label, which halves long chains.
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        spread = stored(spread.join(jump, "label", "left").select(
            "id", "old", F.least("label", "next").alias("label")), "labels")
        labels = spread.select("id", "label")
        if spread.filter("label < old").isEmpty():
            return labels


def group_near_duplicates(docs: DataFrame, least_similarity: float = 0.8, members_per_task: int = 200,
                          members_per_block: int = 1500, bytes_per_block: int = 1 << 22) -> DataFrame:
    """``doc_id, group_id`` of every document; the group's smallest ``doc_id`` names it.

    Equal texts are one group (null counts as empty), and texts that share a
    band and are at least ``least_similarity`` alike are linked; groups are
    what links connect.  In each band the first document is compared with all
    others.  Those that this leaves apart from most of their band are compared
    with all of it, in blocks of at most about ``members_per_block`` texts and
    ``bytes_per_block`` bytes, which bounds what a task holds.
    """
    docs = named(docs, F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(rarities(word_frequencies(docs)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = [_draws(k) for k in range(BANDS * ROWS)]
        for batch in batches:
            for some in slices(batch, "text"):
                rows, bands = band_keys(*weighted_shingles(find_words(*text_bytes(some["text"])), rarity.value), draws)
                own = np.full(some.num_rows, -1)
                own[rows] = np.arange(len(rows))
                lists = [bands[i].view(np.int64) if i >= 0 else None for i in own]
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["same"], pa.array(lists, pa.list_(pa.int64()))],
                                                 ["doc_id", "same", "bands"])

    signed = stored(docs.withColumn("same", F.md5("text")).mapInArrow(
        sign, "doc_id long, same string, bands array<long>"), "signatures")
    copies = signed.groupBy("same").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    placed = copies.select("first", F.posexplode("bands").alias("band", "key"))
    shared = placed.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1")
    sharing = placed.join(shared, ["band", "key"]).select(
        F.col("first").alias("id"), F.xxhash64("band", "key").alias("band"), "n")
    # The text that the others were made from agrees with most of them, so
    # documents with many band partners are compared first.
    partners = sharing.groupBy("id").agg((-F.sum("n")).alias("less"))
    members = stored(sharing.join(partners, "id").withColumn("order", F.struct("less", "id")).drop("less"), "band-members")
    first = members.groupBy("band").agg(F.min("order").alias("first")).select("band", F.col("first.id").alias("leader"))
    grouped = members.select("id").distinct()
    texts = stored(docs.filter(likely_in(grouped)(F.col("doc_id"))).join(
        grouped.withColumnRenamed("id", "doc_id"), "doc_id"), "band-texts")

    def compare(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [("is_leader", "descending"), ("id", "ascending")])
        table = table.take(order)
        words = find_words(*text_bytes(table["text"].combine_chunks()))
        row, key, weight = weighted_shingles(words, rarity.value)
        bounds = np.searchsorted(row, np.arange(table.num_rows + 1))
        sets = [(key[a:b], weight[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        ids = table["id"].to_pylist()
        found = [ids[i] for i in range(1, len(ids)) if similarity(sets[0], sets[i]) >= least_similarity]
        return pa.table([pa.array([ids[0]] * len(found), pa.int64()), pa.array(found, pa.int64())], ["a", "b"])

    def alike(pairs: DataFrame) -> DataFrame:
        """Those pairs ``leader, id`` that are similar enough."""
        sizes = pairs.groupBy("leader").agg((F.count("*") / members_per_task).cast("int").alias("parts"))
        pairs = pairs.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts") + 1))
        leaders = pairs.select("leader", "part").distinct().select(
            "leader", "part", F.col("leader").alias("id"), F.lit(True).alias("is_leader"))
        rows = pairs.select("leader", "part", "id", F.lit(False).alias("is_leader")).union(leaders)
        return rows.join(texts, F.col("id") == F.col("doc_id")).drop("doc_id").groupBy("leader", "part").applyInArrow(
            compare, "a long, b long")

    links = stored(alike(members.join(first, "band").filter("id != leader").select("leader", "id").distinct()), "alike")
    labels = connected(links)
    # Bands whose members are not all connected yet.
    placed = members.filter("n > 2").select("band", "id").join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    usual = placed.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("label", F.struct("n", "label")).alias("usual"), F.count("*").alias("labels")).filter("labels > 1")
    placed = stored(placed.join(usual, "band").select("band", "id", "label", (F.col("label") != F.col("usual")).alias("apart"))
                    .join(texts.select(F.col("doc_id").alias("id"), F.octet_length("text").alias("bytes")), "id"), "unconnected")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        """How many blocks the rows of each band make."""
        return rows.groupBy("band").agg(F.ceil(F.greatest(
            F.count("*") / members_per_block, F.sum("bytes") / bytes_per_block)).cast("int").alias(name))

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))

    apart = placed.filter("apart")
    sized = placed.join(blocks(apart, "owns").join(blocks(placed, "alls"), "band"), "band")
    columns = ["band", "own", "all", "id", "label"]
    rows = spread(sized.filter("apart"), "own", "all").select(*columns, F.lit(True).alias("is_own")).union(
        spread(sized, "all", "own").select(*columns, F.lit(False).alias("is_own")))

    def link(table: pa.Table) -> pa.Table:
        ids, at, place = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
        own = table["is_own"].to_numpy()
        shingles = weighted_shingles(find_words(*text_bytes(table["text"].take(pa.array(at)).combine_chunks())), rarity.value)
        found = link_apart(ids, table["label"].to_numpy()[at], place[own], place[~own], shingles, least_similarity)
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], []))], ["a", "b"])

    more = stored(rows.join(texts, F.col("id") == F.col("doc_id")).drop("doc_id").groupBy("band", "own", "all").applyInArrow(
        link, "a long, b long"), "alike")
    if not more.isEmpty():
        labels = connected(links.union(more))
    return signed.select("doc_id", "same").join(copies.select("same", "first"), "same").join(
        labels, F.col("first") == F.col("id"), "left").select("doc_id", F.coalesce("label", "first").alias("group_id"))
