"""Operators on documents against brute force, on texts made up for the tests."""

import collections
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tokenlake.llm.context_mixing import Coder, Mixer, _taken, huffman, learn, score_texts
from tokenlake.llm.importance import resample
from tokenlake.llm.mixing import exponent_for, mix_sources, passes, tempered
from tokenlake.llm.neighbours import with_next
from tokenlake.llm.quality_rules import bucket_log_ratios, quality_rules
from tokenlake.llm.repeated_passages import remove_repeated_passages
from tokenlake.llm.sharding import pack, shard_documents
from tokenlake.llm.simhash import close_pairs, near_duplicates, simhash
from tokenlake.llm.sketches import containment, sketch

FORM = "doc_id long, text string, source string, _words string, quality string"


def made_texts(seed: int = 3) -> list[tuple]:
    """Random texts with copies, shared passages, nulls, white space of several kinds, ties and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "THE", "#", "日本"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(35)
    rows = [(i, say(rng.randint(1, 90)), f"s{i % 3}") for i in range(60)]
    rows += [(60 + i, say(10) + "\n" + passage + "\t" + say(i), "s0") for i in range(12)]
    rows += [(80 + i, rows[0][1], "s1") for i in range(8)]
    loop = say(9)
    rows += [(90, f"{loop} " * 6, "s1"), (91, None, None), (92, "", "s2"), (93, " \n ", "s2"), (94, None, "s2"), (None, say(30), "s0"), (95, "x" * 5000, "s0")]
    rows += [rows[3], rows[3]]
    rng.shuffle(rows)
    return [(*r, "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), FORM).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FORM)


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {(r.doc_id, r.text): simhash((r.text or "").encode()) for r in docs.collect()}
    assert sorted(str(r.fingerprint % 2**64) for r in rows) == sorted(str(prints[r.doc_id, r.text]) for r in docs.collect())
    group = {p: {p} for p in prints.values()}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = lambda p: min(k for (k, _), q in prints.items() if q in group[p] and k is not None) if any(q in group[p] and k is not None for (k, _), q in prints.items()) else None
    assert all(r.component == least(r.fingerprint % 2**64) for r in rows)
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_pairs_find_every_pair(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints) for _ in range(8)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in close_pairs(spark.createDataFrame(signed, "p long"), distance).collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance}


def test_passages_equal_brute_force(spark, docs, nothing):
    texts = sorted({(r.doc_id is not None, r.doc_id or 0, r.text) for r in docs.collect()}, key=lambda r: r[:2])
    seen, want = set(), {}
    for known, key, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone[i : i + 20] = [True] * 20 if window in seen else gone[i : i + 20]
            seen.add(window)
        want[key if known else None] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == docs.count() and sum(r.n_removed for r in rows) > 0
    for r in rows:
        assert (r.n_words, r.n_removed, " ".join((r.text or "").encode().decode().split())) == (*want[r.doc_id][:2], " ".join(want[r.doc_id][2].split()))
        assert sum(s.end - s.start for s in r.removed) == r.n_removed and r._words == "clash"
    assert remove_repeated_passages(nothing).count() == 0


def test_passages_keep_columns_with_clashing_names(docs):
    clash = docs.limit(20).withColumnsRenamed({"source": "_key", "quality": "_GAPS", "doc_id": "_tie"})
    found = remove_repeated_passages(clash, key="_tie")
    assert found.columns[:5] == clash.columns
    assert sorted(map(repr, found.select("_key", "_tie", "_GAPS").collect())) == sorted(map(repr, clash.select("_key", "_tie", "_GAPS").collect()))


def test_quality_statistics_equal_brute_force(docs, nothing):
    rows = quality_rules(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    assert len(rows) == docs.count() and rows[0].quality == "clash"
    for r in rows:
        text, words = r.text or "", (r.text or "").encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        q = r["quality_"]
        assert want == (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words)
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules(nothing, nothing.select("doc_id")).count() == 0


def test_quality_rules_refuse_what_trusted_texts_lack(spark):
    rng = random.Random(5)
    good = [(i, " ".join(rng.choice(["sun", "moon", "star", "sky", "rain"]) for _ in range(60))) for i in range(150)]
    bad = [(i + 150, " ".join(rng.choice(["BUY!!", "NOW!!", "WIN!!", "$$$"]) for _ in range(60))) for i in range(50)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    rows = quality_rules(docs, docs.where("doc_id < 80").select("doc_id")).select("doc_id", "quality.kept", "quality.base_failed").collect()
    assert all(r.kept == (r.doc_id < 150) for r in rows if not r.base_failed)
    drawn = resample(docs, docs.where("doc_id < 80").select("doc_id"), 0.75).collect()
    assert {r.doc_id for r in drawn if r.kept} == set(range(150))


def test_quality_rules_refuse_common_words_said_several_times(spark):
    rng = random.Random(6)

    def prose():
        at = rng.randrange(300)
        return " ".join(f"w{(at := (at + rng.choice([1, 7])) % 300)}" for _ in range(60))

    good = [(i, prose()) for i in range(200)]
    stutter = [(i + 200, " ".join(f"w{w}" for w in rng.sample(range(300), 10) for _ in range(6))) for i in range(50)]
    docs = spark.createDataFrame(good + stutter, "doc_id long, text string")
    rows = quality_rules(docs, docs.where("doc_id < 100").select("doc_id")).select("doc_id", "quality.kept", "quality.base_failed").collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(200))


def test_resampling_draws_the_share(docs, nothing):
    rows = resample(docs, docs.where("doc_id < 30").select("doc_id"), 0.5).collect()
    assert len(rows) == docs.count() and abs(sum(r.kept for r in rows) - len(rows) / 2) <= 3
    assert resample(nothing, nothing.select("doc_id"), 0.5).count() == 0


def test_packing_fills_shards_and_isolates_large_groups():
    sizes = [(9000, 1), (700, 3), (90, 40), (7, 500), (1, 900)]
    room = [0] * 4
    for size, shard, first, end in pack(sizes, 4):
        room[shard] += size * (end - first)
    assert sum(room) == sum(s * n for s, n in sizes)
    assert sorted(room)[-1] == 9000 and max(sorted(room)[:-1]) - min(room) <= 2


def test_shards_keep_equal_texts_together(docs, nothing):
    rows = shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == len({texts[r.doc_id] for r in rows})
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shard_documents(nothing).count() == 0


def test_mixing_reads_every_document_within_the_limit(docs, nothing):
    tokens = {"a": 900, "b": 90, "c": 10}
    often = passes(tokens, tempered(tokens, exponent_for(tokens, 4.0)))
    assert min(often.values()) == pytest.approx(1) and max(often.values()) == pytest.approx(4)
    weights = tempered(tokens, exponent_for(tokens, entropy=0.9))
    assert -sum(w * np.log(w) for w in weights.values()) == pytest.approx(0.9)
    rows = mix_sources(docs).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()} and max(r["pass"] for r in rows) <= 1
    assert mix_sources(nothing).count() == 0


def test_sketches_estimate_containment(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    pairs = [(" ".join(words), " ".join(words[1000:1400])), ("a b", "a b"), ("", None), ("a b c", "d"), (" ".join(words[:2000]), " ".join(words[2000:]))]
    near = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(containment(sketch(F.col("a")), sketch(F.col("b")))).collect()]
    assert near == [1.0, 1.0, 1.0, 0.0, 0.0]


def test_next_row_across_ranges(spark, monkeypatch):
    monkeypatch.setattr("tokenlake.llm.neighbours.RUN", 7)
    keys = random.Random(1).sample(range(1000), 60)
    rows = with_next(spark.createDataFrame([(k, k) for k in [*keys, None]], "k long, v long"), "k", ["v"]).collect()
    order = [None, *sorted(keys)]
    assert {r.k: r.next_v for r in rows} == dict(zip(order, [*order[1:], order[0]]))


def test_language_model_counts_and_probabilities(docs, nothing):
    held = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))
    rows = score_texts(docs, ~held).collect()
    assert len(rows) == docs.count()
    count = collections.Counter()
    for r in docs.collect():
        if r.doc_id is None or r.doc_id % 4:
            count.update([*(r.text or "").encode().lower().split(), b"\n"])
    n, v = sum(count.values()), len(count)
    want = {r.doc_id: sum(math.log10((count[w] + 1) / (n + v + 1)) for w in [*(r.text or "").encode().lower().split(), b"\n"]) for r in docs.collect()}
    assert all(r.train_tokens == n and r.base_score == pytest.approx(want[r.doc_id]) and r.score < 0 for r in rows)
    assert score_texts(nothing, F.lit(True)).count() == 0


def small_coder() -> Coder:
    return Coder([(b"w%d" % i, 50 - i) for i in range(30)], [(b"her", 12)], others=8, texts=10, bits=14)


def test_next_token_probabilities_sum_to_one():
    coder = small_coder()
    slots, bits, _ = coder.decisions(np.concatenate([coder.tokens(b"w1 w2 other w3 w1")[0]] * 50))
    mixer = Mixer(np.stack([sum(np.bincount(s[bits == b], minlength=3 << 14) for s in slots) for b in (0, 1)]))
    mixer.take(mixer.lesson(mixer.adapt(slots, bits, False)))
    total = 0.0
    for last in range(33):
        slots, bits, token = coder.decisions(np.array([1, 2, last]))
        total += 10 ** mixer.score(slots, bits, token, 3, False)[2]
    assert total == pytest.approx(1)


def test_codes_of_words_are_free_of_prefixes():
    nodes, bits, start = huffman([5, 1, 1, 9, 2])
    codes = ["".join(map(str, bits[a:b])) for a, b in zip(start, start[1:])]
    assert sum(2.0 ** -len(c) for c in codes) == 1 and len(set(codes)) == 5
    assert not any(a != b and b.startswith(a) for a in codes for b in codes)
    assert len(codes[3]) == 1 and all(nodes[a] == nodes[0] for a in start[:-1])


def test_spelling_leaves_out_what_the_ending_tells():
    coder = small_coder()
    words = [b"other", b"her", b"unlike", b"a"]
    owners = coder.spelling(words, told=True)[2]
    assert np.bincount(owners, minlength=4).tolist() == [8 * 3, 8, 8 * 7, 8 * 2]
    assert coder.tokens(b"Other unlike w3")[0].tolist() == [30, 31, 3, 32]


def test_model_learns_from_every_text_and_word(spark):
    coder = small_coder()
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(32)}" for _ in range(20)).encode() for _ in range(1500)]
    frame = lambda rows: spark.createDataFrame([(bytearray(r),) for r in rows], "text binary").repartition(3)
    words = [b"w30", b"w31"]
    mixer = learn(coder, lambda: coder, frame(texts), frame(words), 3 * 4_000_000, 2)
    counts = np.zeros((2, 3 << 14))
    counts[:, : 1 << 14] = coder.alone_counts()
    for decided, first in ((coder.of_texts(texts), 1), (coder.of_words(words), 0)):
        for row in decided[0][first:]:
            np.add.at(counts, (decided[1].astype(int), row), 1)
    assert (mixer.logits == Mixer(counts).logits).all() and np.isfinite(mixer.weights).all()


def test_tokens_in_equal_contexts_are_looked_up_once():
    coder = small_coder()
    texts = [b"w1 w2 other w3 unlike"] * 50
    for spelt, (slots, bits) in ((False, coder.of_texts(texts)), (True, coder.of_words(texts))):
        counts, want = np.zeros((2, 3 << 14)), np.zeros((2, 3 << 14))
        looked_up = 0
        for own, bit, times in _taken(coder, pa.array(texts, pa.binary()), spelt):
            looked_up += len(bit)
            for row in own:
                np.add.at(counts, (bit.astype(int), row), times)
        for row in slots:
            np.add.at(want, (bits.astype(int), row), 1)
        assert looked_up * 50 <= len(bits) and (counts == want).all()


def test_tokens_end_at_ascii_white_space_only():
    coder = small_coder()
    for text in ("\x0b \u00c4hre\x1cw1\u00a0w2  W3\t", "", " \n", "w1", "\u00e9 her HER a"):
        words = text.encode().lower().split()
        known = {b"w%d" % i: i for i in range(30)}
        symbols, rare = coder.tokens(text.encode())
        assert rare == [w for w in words if w not in known]
        assert symbols.tolist() == [known.get(w, 30 if w[-3:] == b"her" else 31) for w in words] + [32]


def test_lessons_count_by_the_decisions_they_have_seen():
    mixer, taught = (Mixer(np.zeros((2, 3 << 14))) for _ in range(2))
    kept, lessons = mixer.weights[1].copy(), 0
    for many, w, r in ((30, 1.0, 0.2), (10, 2.0, 0.6)):
        seen = np.zeros((128, 33))
        seen[0, 5] = many
        taught.weights, taught.refined = np.full((128, 3), w), np.full((128, 33), r)
        lessons = lessons + taught.lesson(seen)
    mixer.take(lessons)
    assert mixer.weights[0] == pytest.approx([1.25] * 3) and mixer.refined[0, 5] == pytest.approx(0.3)
    assert (mixer.weights[1] == kept).all()


def test_ratios_of_many_words_take_little_memory(spark):
    docs = spark.range(20).selectExpr("id as doc_id", "array_join(transform(sequence(1, 10000), i -> concat('w', id * 10000 + i)), ' ') as text")
    tracemalloc.start()
    ratios = bucket_log_ratios(docs, spark.range(5), "text", "doc_id", 1 << 18)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(ratios), min(ratios) < 0 < max(ratios)) == (1 << 18, True)
    assert peak < 25_000_000


def test_ratios_are_not_written_out_in_the_plan(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five six")], "doc_id long, text string")
    quality_rules(docs, docs.select("doc_id").limit(1)).explain()
    assert 0 < len(capsys.readouterr().out) < 50_000
