import random
import re

import xxhash

from opsledger.llm.components import connected_components
from opsledger.llm.simhash import fingerprint, near_duplicates, near_pairs


def brute_fingerprint(text, lower):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), 42).intdigest() for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    names = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if names[b] < names[a] and linked(a, b):
                    names[a], changed = names[b], True
    return names


def test_fingerprint_equals_brute_force(odd_texts, lower):
    for text in odd_texts:
        assert fingerprint((text or "").encode()) == brute_fingerprint(text, lower)


def test_pairs_within_three_bits(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1, 7, 15, 1 << 63, 3 << 31, 1 << 31}
    for value in list(prints):
        for bits in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    found = [(r.a, r.b) for r in near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in signed for b in signed if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_groups_equal_brute_force(spark, documents, odd_texts, lower):
    draw = random.Random(4)
    base = [" ".join(draw.choices("abcdefghij", k=400)) for _ in range(4)]
    texts = odd_texts + [x + " k" * (i % 3) for i in range(12) for x in base] + [f"short {i} text" for i in range(20)]
    prints = [brute_fingerprint(text, lower) for text in texts]
    names = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(spark, documents(texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", names[i]) for i in range(len(texts))}


def test_no_documents(spark, documents):
    assert near_duplicates(spark, documents(["x"]).limit(0)).count() == 0


def test_components_of_paths_stars_and_rings(spark):
    draw = random.Random(6)
    names = draw.sample(range(1000), 260)
    path, star, ring, pair = names[:120], names[120:200], names[200:258], names[258:]
    links = [*zip(path, path[1:], strict=False), *((star[0], x) for x in star), *zip(ring, ring[1:] + ring[:1], strict=True),
             tuple(pair), tuple(reversed(pair)), (5000, 5000)]
    found = {r.node: r.component for r in connected_components(
        spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: min(group) for group in (path, star, ring, pair) for x in group}
