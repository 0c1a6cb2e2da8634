"""The corpus operators against brute force, round trips and held-out labels, with odd rows. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tickflow.llm import exact_dedup, fingerprint, jaccard, language, mixing, personal_data, pieces, quality, quotes, toxicity
from tickflow.llm.components import connected_components
from tickflow.llm.shared import fold, read_documents, read_labels

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size string, hash string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("bdfgklmnprst") + draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(n)]


BASE = words(1, 120)
TEXTS = [None, "", "  \n", "one", "One", "a b c", " ".join(BASE), " ".join(BASE).upper(), " ".join(BASE[:60] + ["new"] + BASE[61:])]
TEXTS += [" ".join(BASE[:30] + words(2, 90)), "é" * 3000, " ".join(words(3, 20000)), "one", None]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, TEXTS).cache()


def test_exact_copies_compare_bytes_within_a_hash(spark, odd):
    for content_hash in (F.md5, lambda text: F.length(text) % 2):
        rows = exact_dedup.exact_copies(odd, content_hash=content_hash).collect()
        groups = {}
        for i, text in enumerate(TEXTS):
            groups.setdefault(text or "", []).append(i)
        assert len(rows) == len(TEXTS)
        for row in rows:
            text = TEXTS[row.doc_id] or ""
            assert (row.keep_id, row.group_size, row.kept) == (groups[text][0], len(groups[text]), row.doc_id == groups[text][0])
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(odd).count() == len(groups)


def test_one_row_of_each_text_stays_when_ids_repeat(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c"), (3, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for keep, wanted in (("smallest", [(1, "a"), (1, "b"), (None, "c"), (3, None)]), ("largest", [(2, "a"), (1, "b"), (None, "c"), (4, "")])):
        assert Counter(map(tuple, exact_dedup.drop_copies(docs, keep=keep).collect())) == Counter(wanted)


def linked(texts, n, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, n, percent):
    draw, texts = random.Random(n), list(TEXTS)
    for size in (5, 8, 9, 10, 14, 40, 200):
        base = words(size, size)
        for _ in range(12):  # copies with edits on both sides of the threshold, some of edited copies
            copy = list(texts[-1].split() if texts[-1] and draw.random() < 0.3 else base)
            for _ in range(draw.randint(0, max(1, len(copy) // 40))):
                copy[draw.randrange(len(copy))] = f"e{draw.randint(0, 99)}"
            texts.append(" ".join(copy))
    rows = jaccard.similar_documents(documents(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked(texts, n, percent)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FAMILY_PART", 7)
    texts = [" ".join(BASE[:i] + [f"x{i}"] + BASE[i + 1 :]) for i in range(60)] + ["quite another text altogether"]
    rows = jaccard.similar_documents(documents(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked(texts, 4, 85)


def test_components_of_paths_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((50, 51, 52), 50)}


def test_fingerprints_follow_edits(spark, odd):
    rows = {r.doc_id: r for r in fingerprint.edited_fingerprints(odd).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == fingerprint.fingerprint(text)
        assert rows[i].edited_fingerprint == fingerprint.fingerprint(edited)
    assert rows[11].near_edited > 0.3 and rows[11].near_next < 0.2
    assert len({r.fingerprint for r in fingerprint.fingerprints(odd).where("doc_id in (3, 12)").collect()}) == 1


def test_pieces_restore_every_text(spark, odd):
    rows = pieces.encode_texts(odd).collect()
    assert all(r.restored is (None if TEXTS[r.doc_id] is None else True) for r in rows)
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = ["", " ", "  two  blanks ", "line\nend\t", "▁ 😀 日本", "\x00", None, "a" * 5000]
    assert pieces.decode(pieces.encode(pa.array(texts), vocabulary), vocabulary).to_pylist() == texts


def test_pieces_have_the_best_score(spark):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    spelled = [bytes(vocabulary.bytes[a:b]).decode() for a, b in zip(vocabulary.offsets[:-1], vocabulary.offsets[1:]) if b - a != 1]
    assert spelled
    score = {}
    for i, s in zip(vocabulary.ids, vocabulary.scores):
        score[bytes(vocabulary.bytes[vocabulary.offsets[i] : vocabulary.offsets[i + 1]]).decode()] = s
    by_id = dict(zip(vocabulary.ids, vocabulary.scores))
    for word in ["international", "consequences", "worthless", "xqzjk", "straße", *words(9, 30)]:
        best = [0.0]
        for end in range(1, len(word) + 2):
            best.append(max(best[k] + score[(" " + word)[k:end]] for k in range(end) if (" " + word)[k:end] in score))
        found = pieces.encode(pa.array([word]), vocabulary).to_pylist()[0]
        assert abs(sum(by_id[i] for i in found) - best[-1]) < 1e-9


def test_personal_data_spans():
    text = "Mail jo.e@mail.example.org or call +49 (30) 1234-567, card 4539 1488 0343 6467, 10.0.0.256 10.0.0.25 DE89370400440532013000."
    found = {(kind, text[a:b]) for kind, a, b, _ in personal_data.find_spans(text)}
    wanted = {("email", "jo.e@mail.example.org"), ("phone", "+49 (30) 1234-567"), ("card", "4539 1488 0343 6467")}
    assert found == wanted | {("ip", "10.0.0.25"), ("iban", "DE89370400440532013000")}
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []
    assert personal_data.find_spans("9" * 50000 + "a" * 50000 + "@x 4539 1488 0343 6468") == []


def test_account_numbers_end_before_capitals_and_digits():
    # published sample numbers in made-up letter footers
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    for number in (german, norwegian, german.replace(" ", "")):
        for after in ("", ".", " BIC COBADEFFXXX", " 12 May", " 2024 A 7", f" {british} BIC", " Bank", "\nBIC"):
            text = f"IBAN {number}{after}"
            found = [text[a:b] for k, a, b, _ in personal_data.find_spans(text) if k == "iban"]
            assert found == [number] + [british] * (british in after)
    wrong = "DE89 3704 0044 0532 0130 01 BIC, DE89370400440532013000X"
    assert not [s for s in personal_data.find_spans(wrong) if s[0] == "iban"]


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("ab.@@ -é") for _ in range(draw.randint(0, 25)))
        assert [(a, b) for k, a, b, _ in personal_data.find_spans(text) if k == "email"] == [m.span() for m in plain.finditer(text)]


def test_mixing_meets_targets(spark):
    rows = [(i, [None, "a", "b", "c"][0 if i % 50 == 0 else 1 + i % 3], i % 97) for i in range(6000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r, (_, source, size) in zip(sorted(found), rows, strict=True):
        sizes[source] += size
        taken[source] += r.copies * size
        targets[source] = r.target
        assert r.copies <= 3
    total, weights = sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    capped = {s for s in sizes if total * weights[s] / 13 > 3 * sizes[s]}
    left = total - sum(3 * sizes[s] for s in capped)
    for s in sizes:
        share = 3 * sizes[s] if s in capped else left * weights[s] / sum(weights[o] for o in sizes if o not in capped)
        assert abs(targets[s] - share) < 1e-6 * total and abs(taken[s] - share) <= 97
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, source string, size bigint")).count() == 0


def test_replies_follow_quotes(spark):
    rows = [(1, 0, "user", "Shall we meet on Monday?"), (1, 1, "user", "The report is late."), (1, 3, None, "> shall we meet on monday\nYes.")]
    rows += [(1, 4, "user", "Jo wrote:\n> > Shall we meet on Monday?\n> Yes.\nGood."), (1, None, "user", None), (2, 0, "user", "Yes."), (2, 0, "user", "Yes.")]
    found = quotes.reply_order(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    got = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in found}
    assert got == {
        (1, 0): ("Shall we meet on Monday?", None, 0, 0),
        (1, 1): ("The report is late.", 0, 0, 1),
        (1, 3): ("Yes.", 0, 0, 1),
        (1, 4): ("Good.", 3, 0, 2),
        (1, None): ("", None, None, 0),
        (2, 0): ("Yes.", None, 0, 0),
    }


def answers(spark, rows):
    """Which turn each turn of one made-up conversation answers."""
    messages = spark.createDataFrame([(1, turn, "user", text) for turn, text in rows], "conv_id bigint, turn bigint, role string, text string")
    return {r.turn: r.reply_to for r in quotes.reply_order(messages).collect()}


def test_deeper_quotes_link_replies_to_missing_messages(spark):
    rows = [(0, "Who has the key?"), (1, "Lunch is at noon."), (4, "> > Who has the key?\n> Ask Kim.\nKim is away.")]
    rows += [(7, "> > > Lunch is at noon.\n> > Who has the key?\n> Nobody knows.\nI do.")]
    assert answers(spark, rows) == {0: None, 1: 0, 4: 0, 7: 0}


def test_languages_of_held_out_documents(spark, sf01):
    known = language.document_languages(spark, sf01).where("held_out").join(read_documents(spark, sf01), "doc_id")
    assert known.where("lang_pred = lang").count() >= 0.97 * known.count()


def test_languages_without_letters_or_training(spark, odd):
    model = language.fit_languages(["the cat and the dog", "der Hund und die Katze", "12"], ["en", "de", "en"])
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()}
    assert found[0] == found[1] == found[2] == language.UNKNOWN != found[3]
    assert language.identify_languages(odd, None).where("lang_pred = 'und'").count() == len(TEXTS)


def test_emoji_are_no_letters():
    model = language.fit_languages(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    names, scores = model.predict(["\U0001f600 12 \U0001f44d!", "\U00020000\U00020001", "the cat \U0001f600"])
    assert names[0] == language.UNKNOWN and scores[0] == 0
    assert language.UNKNOWN not in names[1:]


def test_toxicity_of_held_out_documents(spark, sf01):
    rated = toxicity.document_toxicity(spark, sf01).where("held_out").join(read_labels(spark, sf01), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in rated.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.5 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.03 * counts[0, 0]


def test_quality_keeps_good_texts_and_rejects_bad_ones(spark, sf01):
    docs, labels = read_documents(spark, sf01), read_labels(spark, sf01)
    trusted = labels.where((F.col("quality") == 1) & (fold(F.col("doc_id"), 4) != 0))
    rated = quality.rate_quality(docs, trusted).join(labels.where(fold(F.col("doc_id"), 4) == 0), "doc_id")
    shares = {r.quality: r.share for r in rated.groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert shares[1] >= 0.95 and shares[0] <= 0.35


def test_rare_pairs_count_outside_the_common_table(spark, odd):
    counts = quality.count_pairs(odd.where("doc_id % 2 = 0 and text <> ''").select("text")).cache()
    whole = {r.doc_id: r.perplexity for r in quality.perplexities(odd, counts, quality.fit_words(counts)).collect()}
    split = {r.doc_id: r.perplexity for r in quality.perplexities(odd, counts, quality.fit_words(counts, common_pairs=3)).collect()}
    assert whole.keys() == split.keys() and whole[0] is whole[1] is None
    assert all(whole[i] == pytest.approx(split[i], rel=1e-5) for i in whole if whole[i])


def test_perplexity_is_that_of_interpolated_kneser_ney(spark):
    draw, names = random.Random(3), words(2, 30)
    texts = [[draw.choice(names[: draw.randint(1, 30)]) for _ in range(60)] for _ in range(20)]
    docs = documents(spark, [" ".join(t) for t in texts])
    counts = quality.count_pairs(docs.where("doc_id < 15").select("text")).cache()
    model = quality.fit_words(counts, common_pairs=20)
    found = {r.doc_id: r.perplexity for r in quality.perplexities(docs, counts, model).collect()}

    pairs = Counter(p for t in texts[:15] for p in zip(["", *t], t))
    firsts, total = Counter(b for _, b in pairs), Counter()
    for (a, _), n in pairs.items():
        total[a] += n

    def discounts(numbers):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in numbers)) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        wanted = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return [0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(wanted, 1))]

    high, low = discounts(pairs.values()), discounts(firsts.values())
    shared = sum(low[min(n, 3)] for n in firsts.values()) / len(pairs)
    spelled = {}
    for part in quality.split_words([" ".join(names)]):
        spelled = dict(zip(names, np.exp(-quality._spelled(part, model.spelling())), strict=True))
    for i, text in enumerate(texts):
        cost = 0
        for a, b in zip(["", *text], text):
            alone = (firsts[b] - low[min(firsts[b], 3)]) / len(pairs) + shared * spelled[b]
            free = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == a)
            cost -= math.log((pairs[a, b] - high[min(pairs[a, b], 3)] + free * alone) / total[a] if total[a] else alone)
        assert found[i] == pytest.approx(math.exp(cost / sum(len(w) + 1 for w in text)), rel=1e-4)


def test_senseless_word_order_is_stranger_than_trusted_order(spark):
    # all words begin and end alike, so that the letters around a blank tell nothing about their order
    draw, names = random.Random(5), [f"bar{w}ner" for w in sorted(set(words(6, 200)))]
    follows, texts = {w: draw.sample(names, 2) for w in names}, []
    for _ in range(240):
        texts.append([draw.choice(names)])
        for _ in range(79):
            texts[-1].append(draw.choice(follows[texts[-1][-1]]))
    texts += [draw.sample(t, len(t)) for t in texts[200:]]
    docs = documents(spark, [" ".join(t) for t in texts])
    rated = quality.rate_quality(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    found = {r.doc_id: r.perplexity for r in rated}
    assert all(found[i] * 1.2 < found[i + 40] for i in range(200, 240))
