"""Fingerprints, their links and groups, against a test of every pair."""

import random

import numpy as np

import corpus_pipeline
from effort_ledger.llm.components import star_forest
from effort_ledger.llm.gray_index import link_groups
from effort_ledger.llm.simhash import fingerprint_links, near_duplicates
from tests.llm import plain


def close(a: int, b: int) -> bool:
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= 4


def clustered_codes(draw: random.Random, groups: int, size: int) -> list[int]:
    codes = set()
    for _ in range(groups):
        centre = draw.getrandbits(64)
        for _ in range(size):
            code = centre
            for bit in draw.sample(range(64), draw.randrange(6)):
                code ^= 1 << bit
            codes.add(code)
    return sorted(codes)


def signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def groups_of(root: dict) -> set:
    members = {}
    for node, top in root.items():
        members.setdefault(top, set()).add(node)
    return set(map(frozenset, members.values()))


def test_index_links_the_same_groups_as_all_pairs():
    draw = random.Random(3)
    codes = clustered_codes(draw, groups=40, size=12)

    def rank(code):
        for shift in (1, 2, 4, 8, 16, 32):
            code ^= code >> shift
        return code

    codes.sort(key=rank)
    labels = link_groups(np.array(codes, np.uint64), 4)
    found = dict(zip(codes, labels.tolist(), strict=True))
    assert groups_of(found) == groups_of(plain.roots(codes, close))


def test_links_connect_all_close_fingerprints_also_in_split_nodes(spark):
    codes = clustered_codes(random.Random(5), groups=20, size=10)
    prints = spark.createDataFrame([(signed(code),) for code in codes], "print long")
    expected = groups_of({signed(a): signed(b) for a, b in plain.roots(codes, close).items()})
    for node_limit in (1 << 17, 4):
        links = fingerprint_links(prints, 4, node_limit)
        root = {row["node"]: row["root"] for row in star_forest(links).collect()}
        found = groups_of({signed(code): root.get(signed(code), signed(code)) for code in codes})
        assert found == expected


def test_components_of_a_long_path_and_a_star(spark):
    links = [(at, at + 1) for at in range(60)] + [(100, at) for at in range(101, 140)] + [(7, 7)]
    forest = star_forest(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(row) for row in forest.collect()} == (
        {(at, 0) for at in range(1, 61)} | {(at, 100) for at in range(101, 140)})


def test_documents(spark):
    draw = random.Random(1)
    long = " ".join(draw.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=400))
    texts = [long, long + " omega", long.upper(), None, "", " \n ", "one", "ONE", "two words",
             "Ärger über Straße", " ".join(draw.choices("abcdefgh", k=50)), long.replace(" ", "\n")]
    rows = [(at + 1, text, "x", 0) for at, text in enumerate(texts)]
    rows += [(2, texts[1], "repeated row", 0), (None, "one", "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `print` string, rank int")
    found = near_duplicates(docs, shingle_words=4, distance=4).collect()
    prints = [plain.fingerprint(row[1], 4) for row in rows]
    root = plain.roots(sorted(set(prints)), close)
    smallest = {}
    for row, code in zip(rows, prints, strict=True):
        if row[0] is not None:
            smallest[root[code]] = min(row[0], smallest.get(root[code], 99))
    expected = [(row[0], f"{code:016x}", smallest[root[code]])
                for row, code in zip(rows, prints, strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(3000)) for _ in range(6)]
    near = [text + " end" for text in texts]
    assert all(close(plain.fingerprint(a, 4), plain.fingerprint(b, 4))
               for a, b in zip(texts, near, strict=True))
    rows = [(None, texts[0])] * 3 + [(None, near[0]), (None, texts[1])]  # no ids at all
    rows += [(7, texts[2]), (7, texts[2]), (7, near[2]), (7, texts[3])]  # one id for all
    rows += [(9, texts[4]), (8, near[4]), (None, texts[4]), (10, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drop = corpus_pipeline.drop_near_duplicates
    left = [(row["doc_id"], row["text"].removesuffix(" end")) for row in drop(spark, docs, "").collect()]
    assert sorted(left, key=repr) == sorted(
        zip([None, None, 7, 7, 8, 10], texts, strict=True), key=repr)
