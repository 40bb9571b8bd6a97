"""Near-duplicate documents by weighted MinHash signatures of their five-word runs.

A document is a bag of shingles, each weighted by how often it occurs. Every
shingle owns a Poisson process over (weight, time), the same in all documents;
a signature register keeps the earliest point below the document's weight, so
two registers agree with the probability of the bags' weighted Jaccard
similarity. The weight axis is cut into [0, 1), [1, 2), [2, 4), ... with a
process each, and points come in order of time and stop at a bound all
registers have been filled by, so a shingle costs one random draw, not one for
each register.

Signatures are cut into bands. Documents sharing a band are candidates, and an
exact count of the shared shingles decides. Groups of candidates are settled
without comparing all pairs: the most typical text of a group is compared with
everyone else, which links nearly all near copies. Texts that are left can only
be linked through a shingle that few texts have, which an index of such
shingles finds, or through common shingles alone, for which counts leave few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.graph import connected_components, salted_join
from hierforecast.llm.stages import Stages
from hierforecast.llm.words import Block, blocks, mix
from hierforecast.operators.joins import broadcast_if_small

SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band with a probability below 0.00003.
BANDS = 20
BAND_REGISTERS = 4
# A shingle that so many different texts have is common; texts that share a rarer one are compared directly.
COMMON_TEXTS = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _weights(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, times it occurs in the text), sorted by text and shingle."""
    offsets, h = b.shingles()
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (h[1:] != h[:-1])][:len(h)])
    return text[new], h[new], np.diff(np.append(new, len(h)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """One row of `registers` values for each text; a text without shingles has zeros.

    Registers of two texts agree with the probability sum(min(w)) / sum(max(w)).
    """
    total = np.bincount(text, weight, n_texts)
    out = np.zeros(n_texts * registers, np.uint64)
    # A register is still empty after this time with a probability of exp(-4) / registers.
    until = (np.log(registers) + 4) / np.maximum(total, 1)
    todo = np.flatnonzero(total)
    while len(todo):
        wanted = np.zeros(n_texts, bool)
        wanted[todo] = True
        rows = np.flatnonzero(wanted[text])
        best = np.full(n_texts * registers, np.inf)
        found = []
        level = 0
        while len(rows):
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            found += _points(text[rows], shingle[rows], weight[rows], level, low, width, until, registers)
            level += 1
            rows = rows[weight[rows] > (1 << (level - 1))]
        for place, time, _ in found:
            np.minimum.at(best, place, time)
        for place, time, value in found:
            first = time == best[place]
            out[place[first]] = value[first]
        filled = np.isfinite(best).reshape(n_texts, registers).all(axis=1)
        todo = todo[~filled[todo]]
        until[todo] *= 2
    return out.reshape(n_texts, registers)


def _points(text, shingle, weight, level, low, width, until, registers) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(register place, time, value) of all points before each text's bound with a weight below the shingle's."""
    seed = mix(shingle ^ mix(np.array([level + 1], np.uint64)))
    time = np.zeros(len(seed))
    bound = until[text]
    found, drawn, steps = [], 0, 1
    while len(seed):
        number = np.arange(drawn + 1, drawn + steps + 1, dtype=np.uint64) * _STEP
        value = mix(seed[:, None] + number)
        gaps = -np.log(((value >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53) / (registers * width)
        times = time[:, None] + np.cumsum(gaps, axis=1)
        row, step = np.nonzero(times <= bound[:, None])
        mark = mix(value[row, step] ^ _STEP)
        place = (mark & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
        at = low + (mark >> np.uint64(32)) % np.uint64(width)
        below = at < weight[row].astype(np.uint64)
        found.append(((text[row] * registers + place.astype(np.int64))[below], times[row, step][below], mark[below]))
        going = times[:, -1] <= bound
        seed, time, bound, text, weight = seed[going], times[going, -1], bound[going], text[going], weight[going]
        drawn, steps = drawn + steps, min(steps * 2, 256)
    return found


def _bag_hash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """A 64-bit hash of each text's bag of shingles, whatever their order."""
    total = np.zeros(n_texts, np.uint64)
    np.add.at(total, text, mix(shingle ^ _STEP) * weight.astype(np.uint64))
    return mix(total).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch["text"]):
            n, bag = b.last - b.first, _weights(b)
            sig = signatures(*bag, n, BANDS * BAND_REGISTERS).reshape(n, BANDS, BAND_REGISTERS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, (n, BANDS)).copy()
            for k in range(BAND_REGISTERS):
                bands = mix(bands ^ sig[:, :, k])
            empty = np.bincount(bag[0], minlength=n) == 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][b.first:b.last], "doc_key": batch["doc_key"][b.first:b.last],
                "bag": pa.array(_bag_hash(*bag, n), mask=empty),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), bands.view(np.int64).ravel()),
            })


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bag of each text as a plain set: the k-th occurrence of a shingle counts as a shingle of its own."""
    for batch in batches:
        for b in blocks(batch["text"]):
            text, shingle, weight = _weights(b)
            each = np.repeat(np.arange(len(text)), weight)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(weight) - weight, weight)
            n = b.last - b.first
            offsets = np.r_[0, np.cumsum(np.bincount(text, weight, n))]
            yield pa.RecordBatch.from_pydict({
                "bag": batch["bag"][b.first:b.last],
                "shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), mix(shingle[each] + nth.astype(np.uint64) * _STEP).view(np.int64)),
            })


def _similar(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b, and any other columns) whose bags' weighted Jaccard similarity is at least `similarity`.

    Many pairs may have the same b.
    """
    one = bags.select(F.col("bag").alias("a"), F.col("shingles").alias("of_a"))
    two = bags.select(F.col("bag").alias("b"), F.col("shingles").alias("of_b")).join(pairs.select("b").distinct(), "b", "left_semi")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (salted_join(pairs.join(one, "a"), two, "b", "a")
            .where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select(pairs.columns))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group `docs` (doc_id, text) into classes of near-duplicates.

    Two documents are linked if the weighted Jaccard similarity of their
    five-word shingles (of lower-cased letters and digits) is at least
    `similarity`; classes are the connected groups. One row for each document
    row: doc_id, doc_key, label, class_id (the smallest doc_id of its class) and
    class_size (its rows). Texts without words are like no other: their class
    is their own. Rows without an id join classes, too, and have a null class
    only if no document of it has an id. Where ids are missing or repeated,
    classes can share a class_id; only their label tells them apart.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    signed = stages.keep(texts.mapInArrow(_sign, "doc_id long, doc_key long, bag long, bands array<long>"))

    # Equal bags count once. A bucket is a band's value; only those of several bags matter.
    entries = (signed.where("bag is not null").groupBy("bag").agg(F.first("bands").alias("bands"))
               .select("bag", F.explode("bands").alias("bucket")))
    buckets = stages.keep(_with_company(entries, "bag"))
    keyed = stages.keep(signed.groupBy("bag").agg(F.min("doc_key").alias("doc_key"))
                        .join(buckets.select("bag").distinct(), "bag", "left_semi"))
    bags = stages.keep(texts.select("doc_key", "text").join(broadcast_if_small(keyed), "doc_key").dropDuplicates(["bag"])
                       .select("bag", "text").mapInArrow(_list_shingles, "bag long, shingles array<long>"))
    labels = _linked_bags(buckets, bags, similarity, stages)

    labelled = (signed.join(labels.withColumnRenamed("node", "bag"), "bag", "left")
                .select("doc_id", "doc_key", F.coalesce("component", "bag").alias("label")))
    sizes = (labelled.where("label is not null").groupBy("label")
             .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")).where("class_size > 1"))
    return (salted_join(labelled, sizes, "label", "doc_key", "left")
            .select("doc_id", "doc_key", "label", F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))


def _shingle_counts(bags: DataFrame, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """(common shingles with the number n of their bags, bags with the number `own` of shingles that no other bag has)."""
    counts = (bags.select("bag", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.min("bag").alias("bag"), F.count("*").alias("n")).where(f"n = 1 or n >= {COMMON_TEXTS}"))
    # Both in one table, so that the shingles are counted once.
    both = stages.keep(counts.groupBy(F.expr("n > 1").alias("common"), F.expr("if(n > 1, shingle, bag)").alias("key")).agg(F.sum("n").alias("n")))
    return both.where("common").select(F.col("key").alias("shingle"), "n"), both.where("not common").select(F.col("key").alias("bag"), F.col("n").alias("own"))


def _measured(bags: DataFrame, own: DataFrame, similarity: float) -> DataFrame:
    """The bags that can have a link at all: (bag, size, most, oddity).

    A shingle that no other bag has is never shared, so a bag's other shingles
    are the `most` it can share with any bag. The bags in the middle of a group,
    with few shingles that the others lack, have the least oddity.
    """
    own_size = F.coalesce("own", F.lit(0))
    return (bags.select("bag", F.size("shingles").alias("size")).join(own, "bag", "left")
            .select("bag", "size", (F.col("size") - own_size).alias("most"), (own_size / F.col("size")).alias("oddity"))
            .where(F.col("most") >= similarity * F.col("size")))


def _with_company(entries: DataFrame, label: str) -> DataFrame:
    """The entries of buckets in which `label` has several values."""
    mixed = entries.groupBy("bucket").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low <> high").select("bucket")
    return salted_join(entries, mixed, "bucket", "bag")


# What is known of a bag in a bucket; the order is by oddity.
_BAG = ("oddity", "bag", "label", "size", "most")


def _may_link(one: Column, other: Column, similarity: float) -> Column:
    """Whether two bags with different labels could be similar by the most shingles that they can share."""
    overlap = F.least(one["most"], other["most"])
    return (one["label"] != other["label"]) & (overlap >= similarity * (one["size"] + other["size"] - overlap))


def _as_pairs(met: DataFrame) -> DataFrame:
    """Each pair (one, other) once, with the more typical bag as b."""
    odd, typical = F.greatest("one", "other"), F.least("one", "other")
    return met.select(odd["bag"].alias("a"), typical["bag"].alias("b"), odd["label"].alias("label_a"), typical["label"].alias("label_b")).distinct()


def _pairs_by_rare_shingles(unsettled: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """All pairs of unsettled bags that have a shingle in common which isn't a common one, and may be linked.

    shingles: (bag, shingle, n), n being null for those that fewer than COMMON_TEXTS bags have.
    """
    one = unsettled.select("bag", F.struct(*_BAG).alias("one")).distinct()
    lists = shingles.where("n is null").join(one, "bag").groupBy("shingle").agg(F.collect_list("one").alias("all")).where("size(all) > 1")
    return _as_pairs(lists.select("all", F.explode("all").alias("one")).select(
        "one", F.explode(F.filter("all", lambda other: (other < F.col("one")) & _may_link(F.col("one"), other, similarity))).alias("other")))


def _by_common_shingles(entries: DataFrame, shingles: DataFrame) -> DataFrame:
    """The entries with their common shingles as the most that they can share, and less oddity for widely shared ones."""
    usual = shingles.where("n is not null").groupBy("bag").agg(F.count("*").alias("common"), F.sum(F.log2("n")).alias("weight"))
    return entries.join(usual, "bag").withColumns({"most": F.col("common"), "oddity": F.col("oddity") - F.col("weight") / F.col("size")}).drop("common", "weight")


def _with_partners(entries: DataFrame, similarity: float) -> DataFrame:
    """The entries that, by size and the most they can share, may be linked to one with another label in their bucket.

    Bags i and j can be similar only if size(j) <= reach(i) and size(i) <= reach(j).
    """
    entries = entries.withColumn("reach", F.col("most") * ((1 + similarity) / similarity) - F.col("size") + 1e-6)
    by_label = entries.groupBy("bucket", "label").agg(F.min("size").alias("least"), F.max("reach").alias("furthest"))
    first = by_label.groupBy("bucket").agg(F.min(F.struct("least", "label")).alias("small"), F.max(F.struct("furthest", "label")).alias("far"))
    # The best of the other labels, for entries that have the best one's label themselves.
    second = by_label.join(first, "bucket").groupBy("bucket").agg(
        F.first("small").alias("small"), F.min(F.expr("if(label <> small.label, least, null)")).alias("next_small"),
        F.first("far").alias("far"), F.max(F.expr("if(label <> far.label, furthest, null)")).alias("next_far"))
    return (salted_join(entries, second, "bucket", "bag")
            .where("if(label <> small.label, small.least, next_small) <= reach and if(label <> far.label, far.furthest, next_far) >= size")
            .select("bucket", *_BAG))


def _linked_bags(buckets: DataFrame, bags: DataFrame, similarity: float, stages: Stages) -> DataFrame:
    """Label all `bags` (node, component) so that linked ones have one label.

    buckets: (bucket, bag). In each round a bucket's leaders, its most typical
    bags, are compared with all others outside their own component, then leave
    it; a bucket is settled once what is left of it is one component. After the
    first round, pairs that share a rare shingle are compared, too. From then on
    only common shingles can link what isn't linked yet, which leaves few entries.
    """
    common, own = _shingle_counts(bags, stages)
    sized = _measured(bags, own, similarity)
    labels = bags.select(F.col("bag").alias("node"), F.col("bag").alias("component"))
    unsettled = stages.keep(_with_company(buckets.join(sized, "bag"), "bag").withColumn("label", F.col("bag")))

    def link(pairs: DataFrame, labels: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = stages.keep(_similar(stages.keep(pairs), bags, similarity))
        if found.isEmpty():
            return labels, entries
        joined = connected_components(found.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
        return stages.keep(_relabel(labels, "component", joined, "node")), _relabel(entries, "label", joined, "bag")

    leaders = 1
    while not unsettled.isEmpty():
        entries = unsettled.select("bucket", F.struct(*_BAG).alias("one"), "bag")
        part = F.pmod(F.xxhash64("bag"), F.lit(leaders)).alias("part")
        # One row for each bucket: at most `leaders` heads.
        heads = (entries.groupBy("bucket", part).agg(F.min("one").alias("head")).groupBy("bucket").agg(F.collect_list("head").alias("heads")))
        met = stages.keep(salted_join(entries, heads, "bucket", "bag"))
        pairs = met.select("one", F.explode(F.filter("heads", lambda head: _may_link(F.col("one"), head, similarity))).alias("other"))
        rest = met.where(~F.exists("heads", lambda head: head["bag"] == F.col("bag"))).select("bucket", "one.*")
        labels, rest = link(_as_pairs(pairs), labels, rest)
        if leaders == 1:
            rest = stages.keep(_with_company(rest, "label"))
            each = bags.join(rest.select("bag").distinct(), "bag", "left_semi").select("bag", F.explode("shingles").alias("shingle"))
            shingles = stages.keep(salted_join(each, common, "shingle", "bag", "left"))
            labels, rest = link(_pairs_by_rare_shingles(rest, shingles, similarity), labels, rest)
            rest = _by_common_shingles(rest, shingles)
        unsettled = stages.keep(_with_company(_with_partners(stages.keep(rest), similarity), "label"))
        leaders *= 4
    return labels


def _relabel(rows: DataFrame, label: str, joined: DataFrame, spread_by: str) -> DataFrame:
    """`rows` with the labels that have been joined to others replaced by their component's."""
    moved = joined.select(F.col("node").alias(label), F.col("component").alias("_to"))
    return salted_join(rows, moved, label, spread_by, "left").withColumn(label, F.coalesce("_to", label)).drop("_to")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to: doc_id, class_id, class_size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with its columns as they are."""
    shared = Stages(spark, "near-duplicates").keep(near_duplicates(docs).where("class_size > 1"))
    first = shared.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("first"))
    kept = first.select(F.col("first.doc_key").alias("_key"))
    dropped = shared.select(F.col("doc_key").alias("_key")).distinct().join(kept, "_key", "left_anti")
    key = F.xxhash64(docs["doc_id"].cast("long"), docs["text"])
    rest = docs.join(broadcast_if_small(dropped), key == F.col("_key"), "left_anti")
    # A row that comes several times has one key: its copies are told apart only here.
    repeated = shared.groupBy(F.col("doc_key").alias("_key")).count().where("count > 1").join(kept, "_key", "left_semi").select("_key")
    if repeated.isEmpty():
        return rest
    repeated = broadcast_if_small(repeated)
    once = rest.join(repeated, key == F.col("_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, key == F.col("_key"), "left_anti").unionByName(once)
