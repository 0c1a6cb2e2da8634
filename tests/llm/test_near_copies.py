"""Near copies found by sketches against all pairs, with odd rows and large families. All texts are made up."""

import random

import numpy as np
import pytest

from tests.llm.test_corpus import BASE, TEXTS, documents, linked, words
from tickflow.llm import families, sketches


def edited_texts(seed):
    """Texts with edits on both sides of the threshold, some of them edits of edited ones."""
    draw, texts = random.Random(seed), list(TEXTS)
    for size in (4, 5, 8, 9, 14, 40, 200):
        base = words(size, size)
        for _ in range(12):
            copy = list(texts[-1].split() if texts[-1] and draw.random() < 0.3 else base)
            for _ in range(draw.randint(0, max(1, len(copy) // 30))):
                copy[draw.randrange(len(copy))] = f"e{draw.randint(0, 99)}"
            texts.append(" ".join(copy))
    return texts


def components(rows):
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize(("n", "percent"), [(4, 80), (5, 80), (1, 90)])
def test_near_copies_equal_all_pairs(spark, n, percent):
    texts = edited_texts(n)
    assert components(sketches.near_copies(documents(spark, texts), n, percent).collect()) == linked(texts, n, percent)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(families, "PART_SETS", 7)
    # a chain of texts: each is close to its neighbours, but far from most others
    chain, changed = [], list(BASE)
    for i in range(60):
        changed = changed[:i] + [f"x{i}"] + changed[i + 1 :]
        chain.append(" ".join(changed))
    texts = [*chain, *(" ".join(BASE[:i] + ["y"] + BASE[i + 1 :]) for i in range(40)), "quite another text altogether"]
    random.Random(2).shuffle(texts)
    assert components(sketches.near_copies(documents(spark, texts), 4, 80).collect()) == linked(texts, 4, 80)


def test_only_sets_of_candidates_leave_their_place(spark, monkeypatch):
    compare, compared = sketches.family_components, []
    monkeypatch.setattr(sketches, "family_components", lambda f, hashes, percent: compared.append(hashes) or compare(f, hashes, percent))
    texts = [" ".join(BASE), " ".join([*BASE, "more"]), *(" ".join(words(seed, 30)) for seed in range(100, 120))]
    assert components(sketches.near_copies(documents(spark, texts), 4, 80).collect()) == linked(texts, 4, 80)
    plan = compared[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert compared[0].count() == 2


def test_links_join_what_all_pairs_join():
    draw = np.random.default_rng(7)
    for _ in range(50):
        sets = [np.unique(draw.choice(12, size=draw.integers(1, 12))) for _ in range(draw.integers(1, 15))]
        sizes = np.array([len(s) for s in sets])
        alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b))
        wanted, found = list(range(len(sets))), list(range(len(sets)))
        pairs = [(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j])]
        for root, links in ((wanted, pairs), (found, families.family_links(np.concatenate(sets), sizes, 60))):
            for i, j in links:
                low, high = sorted((root[i], root[j]))
                root[:] = [low if r == high else r for r in root]
        assert wanted == found


def test_sketches_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(3)
    for size in (5, 50, 2000):
        shares = []
        for _ in range(200):
            whole = draw.integers(0, 2**63, size=size).astype(np.uint64)
            a, b = sketches.similarity_sketches([whole, whole[: size * 4 // 5]], 87)
            shares.append((a == b).mean())
        assert abs(np.mean(shares) - 0.8) < 0.02
    assert (sketches.similarity_sketches([np.empty(0, np.uint64)], 6) == sketches.similarity_sketches([np.empty(0, np.uint64)], 6)).all()


def test_empty_and_repeated_rows(spark):
    docs = documents(spark, TEXTS)
    assert sketches.near_copies(docs.limit(0)).collect() == []
    twice = sketches.near_copies(docs.union(docs), 4, 80).collect()
    assert len(twice) == 2 * len(TEXTS) and components(twice) == linked(TEXTS, 4, 80)
