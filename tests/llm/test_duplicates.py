"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import xxhash

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.exact_dedup import find_exact_copies, grow_directory
from ledgerspark.llm.simhash import find_near_duplicates, near_fingerprints


def groups_of(n, links):
    smallest = list(range(n))
    for _ in range(n):
        before = smallest[:]
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            return smallest
    return smallest


def test_exact_copies_equal_brute_force(odd_documents):
    # One bucket, one owner each for several buckets, and owners that read more than one.
    for bucket_bytes, most_owners in ((1 << 20, 100), (100_000, 100), (1, 3)):
        found = find_exact_copies(odd_documents, bucket_bytes, most_owners).collect()
        by_text = {}
        for r in odd_documents.collect():
            by_text.setdefault(re.sub("[\x20\x09-\x0d]+", " ", r["text"] or ""), []).append(r["doc_id"])
        ids = lambda own: [x for x in own if x is not None]
        expected = [(d, min(ids(own), default=None), len(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in by_text.items() for d in own]
        order = lambda row: [str(x) for x in row]
        assert sorted([(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found], key=order) == sorted(expected, key=order)
        assert sum(r["kept"] for r in found) == len(by_text)
        assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.range(64).selectExpr("if(id < 60, id * 1000, -id * shiftleft(1L, 56)) as key", "10L as size")
    directory = grow_directory(entries, bucket_bytes=200)
    # The four large keys stay where they were; the small ones share all leading bits but are tried four times.
    assert directory.depth == 2 and [len(split) for split in directory.splits] == [1, 1, 1, 1]
    buckets = {r["key"]: r["bucket"] for r in entries.select("key", directory.bucket("key").alias("bucket")).collect()}
    assert len({b for key, b in buckets.items() if key >= 0}) == 1
    assert {b for key, b in buckets.items() if key < 0} == {3}


def test_directory_halves_a_full_bucket_by_its_next_bit(spark):
    entries = spark.range(64).selectExpr("id * shiftleft(1L, 56) as key", "10L as size")
    directory = grow_directory(entries, bucket_bytes=200)
    sizes = entries.groupBy(directory.bucket("key").alias("bucket")).count().collect()
    # All keys start in one of the four buckets, which is divided until none is overfull.
    assert sum(r["count"] for r in sizes) == 64 and max(r["count"] for r in sizes) * 10 <= 400
    assert all(0 <= r["bucket"] < directory.buckets for r in sizes)


def test_no_documents_have_no_duplicates(no_documents):
    assert find_exact_copies(no_documents).count() == 0
    assert find_near_duplicates(no_documents, 3, 3).count() == 0


def slow_fingerprint(text, size=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_documents):
    draws = random.Random(1)
    words = [f"Word{k}" for k in range(300)]
    texts = [r["text"] for r in odd_documents.where("doc_id < 9").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    for _ in range(30):
        base = draws.choices(words, k=150)
        texts += [" ".join(base)] + [" ".join(base[:at] + ["other"] + base[at + 1 :]) for at in draws.sample(range(150), 4)]
    prints = [slow_fingerprint(text) for text in texts]
    n = len(prints)
    links = [(a, b) for a in range(n) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(links) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in find_near_duplicates(docs, 3, 3).collect()}
    smallest = groups_of(n, links)
    assert found == {k: (f"{prints[k]:016x}", smallest[k]) for k in range(n)}
    assert find_near_duplicates(odd_documents, 3, 3).count() == odd_documents.count()


def test_divided_tries_find_the_same_groups(spark):
    draws = random.Random(2)
    centre = draws.getrandbits(64)
    prints = sorted({centre ^ sum(1 << bit for bit in draws.sample(range(64), draws.randrange(1, 6))) for _ in range(400)} | {draws.getrandbits(64) for _ in range(200)})
    signed = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    smallest = groups_of(len(prints), links)
    for largest in (20_000, 60, 5):
        found = near_fingerprints(nodes, 3, largest)
        assert all((prints[r["a"]], prints[r["b"]]) for r in found.collect())
        components = {r["node"]: r["component"] for r in connected_components(found).collect()}
        assert components == {k: s for k, s in enumerate(smallest) if smallest.count(s) > 1}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 200), (300, 301), (None, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(101), 0) | {300: 300, 301: 300}
    assert connected_components(links.limit(0)).count() == 0
