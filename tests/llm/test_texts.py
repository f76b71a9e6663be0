"""Quality rules, leaks, domain scores and token ids of single texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedtables.llm import byte_bpe, leaks, rans, repetition, token_files, word_tokens
from feedtables.llm.domain_scores import score_documents
from tests.llm.texts import corpus, frame, words


def covered(found, width):
    runs = [tuple(found[i : i + width]) for i in range(len(found) - width + 1)]
    often = Counter(runs)
    return len({k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + width)})


def test_repeats_equal_brute_force():
    r = random.Random(3)
    texts = [t for _, t in corpus(4)] + ["a b c a b c", "x\ny\nx\n\n \nx ", "#é# <a>"]
    texts += ["".join(r.choice(["a", "b ", " ", "\n", "é", "a b c d e f g h i j k "]) for _ in range(r.randint(0, 300))) for _ in range(150)]
    got = repetition.judge(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        longest = next((k for k in range(len(found), 2, -1) if covered(found, k)), None)
        expected = {
            "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": covered(found, 3), "n_covered_words": covered(found, 10),
        }
        assert {k: int(got[k][i]) for k in expected} == expected
        assert got["longest_repeat"][i] == longest if longest else got["longest_repeat"][i] < 3


def test_quality_keeps_prose_and_drops_loops(spark):
    prose = " ".join(f"w{i * 7 % 101}{i % 3}" for i in range(90))
    rows = frame(spark, [(1, prose), (2, "buy now " * 60), (3, None), (4, prose + "\n" + prose)])
    assert {r["doc_id"]: r["kept"] for r in repetition.judge_quality(rows).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_repeated_passages_alone_can_reject_a_text():
    def text(passage):  # 200 words, with the passage twice
        again = [f"p{k}" for k in range(passage)]
        return " ".join(again + [f"w{k}" for k in range(200 - 2 * passage)] + again)
    got = repetition.judge(pa.array([text(45), text(25)]))
    assert got["n_covered_words"].tolist() == [90, 50] and got["longest_repeat"].tolist() == [45, 25]
    assert got["base_failed"].tolist() == [False, False] and got["kept"].tolist() == [False, True]


def align(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = max(0, rows[i][j] + (2 if x == y else -1), rows[i][j + 1] - 1, rows[i + 1][j] - 1)
    return max(map(max, rows))


def test_alignment_equals_the_textbook():
    r = random.Random(1)
    for _ in range(150):
        a, b = ([r.randint(2, 5) for _ in range(r.randint(1, n))] for n in (9, 14))
        assert leaks.align(np.array([a], np.uint64), np.array([b], np.uint64))[0] == align(a, b)


def test_leaks_are_found_edited_or_not(spark):
    r = random.Random(2)
    def text(n):
        return [f"{r.choice('abcdefgh')}{r.randint(0, 60)}" for _ in range(n)]
    items = [(i, " ".join(text(30))) for i in range(6)] + [(6, None), (7, "too short"), (8, "")]
    copy = items[1][1].upper().split()
    edited = items[2][1].split()
    edited[9], edited[20] = "other", "words here"
    rows = [(1, " ".join(text(40) + copy + text(40))), (2, " ".join(edited + text(5))), (3, " ".join(text(200))), (4, None), (5, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {x["doc_id"]: [leak["item_id"] for leak in x["leaks"]] for x in leaks.find_leaks(frame(spark, rows), benchmark).collect()}
    assert found == {1: [1], 2: [2], 3: [], 4: [], 5: []}
    assert leaks.find_leaks(frame(spark, rows), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


@pytest.mark.parametrize("every", [3, 4, 5, 6, 7])
@pytest.mark.parametrize("verbatim", [0, 3])
def test_copies_with_edits_all_over_are_found(spark, every, verbatim):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(34))) for i in range(5)]
    rows = [(i, " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(text.split()))) for i, text in items]
    rows += [(100 + 10 * n + i, text) for n in range(verbatim) for i, text in items]
    found = leaks.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {x["doc_id"]: [leak["item_id"] for leak in x["leaks"]] for x in found} == {i: [i % 10] for i, _ in rows}


def test_leaks_equal_alignment_with_whole_texts(monkeypatch):
    monkeypatch.setattr(leaks, "PAIRS", 50)
    r = random.Random(4)
    common = "which of the following is true".split()
    items = [common + [f"{r.choice('abc')}{r.randint(0, 9)}" for _ in range(r.randint(4, 30))] for _ in range(25)]
    texts = []
    for item in items * 4:
        copy, rate = [], r.random() / 3
        for word in item:
            copy += r.choice([[], ["new"], [word, "more"]]) if r.random() < rate else [word]
        texts.append([f"z{r.randint(0, 99)}" for _ in range(r.randint(0, 60))] + copy + common)
    index = leaks.Items(pa.table({"item_id": range(len(items)), "text": [" ".join(i) for i in items]}))
    found = leaks.find_words(pa.array([" ".join(t) for t in texts]))
    got = {}
    for document, item, share in leaks._scores(index, found.hashes(lower=True), found.first, 0.5):
        got[document, item] = max(share, got.get((document, item), 0))
    shares = {(d, i): align(item, text) / (2 * len(item)) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {pair: share for pair, share in shares.items() if share >= 0.5}


@pytest.mark.parametrize("added", [1, 10, 20, 29])
@pytest.mark.parametrize("place", [3, 15, 26])
def test_copies_with_added_words_get_their_whole_score(added, place):
    item = [f"w{k}" for k in range(30)]
    text = [f"a{k}" for k in range(50)] + item[:place] + [f"b{k}" for k in range(added)] + item[place:] + [f"c{k}" for k in range(50)]
    found = leaks.find_words(pa.array([" ".join(text)]))
    index = leaks.Items(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    shares = [share for _, _, share in leaks._scores(index, found.hashes(lower=True), found.first, 0.5)]
    assert max(shares) == align(item, text) / 60


def test_scores_tell_domains_apart_without_their_own_counts(spark):
    r = random.Random(5)
    rows = [(i, " ".join(r.choice("abcdef" if i % 2 else "uvwxyz") + str(r.randint(0, 5)) for _ in range(60))) for i in range(80)]
    target = spark.createDataFrame([(i,) for i in range(1, 41, 2)] + [(None,), (1,), (999,)], "doc_id bigint")
    got = score_documents(frame(spark, [*rows, (100, None)]), target).collect()
    held_out = {x["doc_id"]: x["loss_difference"] for x in got if x["doc_id"] > 40}
    assert held_out.pop(100) is None and len(got) == 81
    assert max(v for k, v in held_out.items() if k % 2) < min(v for k, v in held_out.items() if not k % 2)


def plain_losses(texts, targets, prior=2.0):
    """Mean losses of each text under both models, with counts made anew without the text and its copies."""
    split = [words((t or "").lower()) for t in texts]

    def counts(chosen):
        single, before, pair = Counter(), Counter(), Counter()
        for i in chosen:
            single.update(split[i])
            before.update([None, *split[i]][:-1] if split[i] else [])
            pair.update(zip([None, *split[i]], split[i]))
        return single, before, pair

    everything, sides = counts(range(len(texts)))[0], [[i for i in range(len(texts)) if (i in targets) == side] for side in (True, False)]
    sizes = [sum(len(split[i]) for i in side) for side in sides]
    for i, mine in enumerate(split):
        losses = []
        for side, factor in zip(sides, (1, min(1, sizes[0] / max(1, sizes[1])) or 1)):
            single, before, pair = counts([j for j in side if split[j] != mine])
            loss = 0
            for a, b in zip([None, *mine], mine):
                base = (single[b] * factor + prior * everything[b] / sum(everything.values())) / (sum(single.values()) * factor + prior)
                loss -= np.log((pair[a, b] * factor + prior * base) / (before[a] * factor + prior))
            losses.append(loss / len(mine) if mine else None)
        yield losses


def test_losses_equal_brute_force_whatever_copies_there_are(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices("abcdeF", k=r.randint(1, 12))) for _ in range(40)] + [None, ""]
    texts += texts[:9] + [texts[3].replace(" ", "\n")] * 3
    ids = [2**53 + i for i in range(len(texts))]  # neighbours are equal as floating-point numbers
    targets = set(range(0, 50, 3))
    target = spark.createDataFrame([(ids[i],) for i in targets], "doc_id bigint")
    got = {x["doc_id"]: x for x in score_documents(frame(spark, [*zip(ids, texts), (None, "")]), target).collect()}
    for i, losses in enumerate(plain_losses(texts, targets)):
        assert [got[ids[i]]["target_loss"], got[ids[i]]["background_loss"]] == (losses if losses[0] is None else pytest.approx(losses))


def test_special_strings_are_told_apart_by_case():
    from tokenizers import Tokenizer

    path = token_files.tokenizer_file()
    whole, known = Tokenizer.from_file(path), word_tokens.WordIds(path)
    special = [t.content for t in whole.get_added_tokens_decoder().values()]
    texts = [f(s) for s in special for f in (str.upper, str, str.title, lambda s: f"a{s}B {s.upper()}{s} x.{s}")] + ["A a"]
    for order in (texts, texts[::-1]):
        for text, ids in zip(order, known.encode(pa.array(order), 1)):
            assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
        known = word_tokens.WordIds(path)


class CountingTokenizer:
    """Counts the texts that the library is asked to encode."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_by_the_line():
    from tokenizers import Tokenizer

    path, r = token_files.tokenizer_file(), np.random.default_rng(5)
    whole, known = Tokenizer.from_file(path), word_tokens.WordIds(path)
    known.tokenizer = counting = CountingTokenizer(known.tokenizer)
    plain = ["".join(r.choice(list("abcdeéßÇF"), 9)) + r.choice(["", ".", "$$$", "'s", "_)"]) for _ in range(3000)]
    signs = ["don't", "a''s", "x<|y", "e=\u0338a", "a-\u0301b", "3a4'll", "naïve…no", "x\u00a0y#1", "A_b", "q'S", "é's!"]
    # Letters that the vocabulary's normal form turns into a letter and a mark.
    split = ["\ufb1d", "İstanbul", "ab"]
    for words in (plain, signs, split, plain + signs + split):
        (ids,) = known.encode(pa.array([" ".join(words)]), 1)
        assert np.frombuffer(ids, "<u2").tolist() == [*whole.encode(" ".join(words), add_special_tokens=False).ids, 1]
        if words is plain:
            assert counting.texts < len(plain) / 2


def test_byte_ids_equal_those_of_the_whole_text(spark):
    encoding = byte_bpe.load(byte_bpe.ranks_file())
    long_ = ["word's end.  " * 20_000, "ab  " + " " * 70_000 + "x y" * 30_000, "\n " * 70_000, "é1" * 80_000]
    for text in long_:
        ids = byte_bpe.encode(encoding, text)
        assert list(ids) == encoding.encode_ordinary(text) and encoding.decode_bytes(ids.tolist()) == text.encode()
    rows = corpus(6, 2)
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, rows), byte_bpe.ranks_file()), byte_bpe.ranks_file()).collect():
        text = dict(rows)[r["doc_id"]] or ""
        assert r["token_ids"] == encoding.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_coder_round_trip_and_checkpoints():
    r = np.random.default_rng(1)
    for n in (0, 1, 1025, 600_000):
        tokens = (r.zipf(1.3, n) % 3000).astype(np.uint16)
        coder = rans.Coder(rans.share_out(np.bincount(tokens, minlength=3000)))
        block = coder.encode(tokens)
        assert (coder.decode(block) == tokens).all()
        assert (coder.decode(block, n // 2, n // 2 + 900) == tokens[n // 2 : n // 2 + 900]).all()


def test_token_files_give_back_every_text_in_order(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", 200)
    whole, rows = Tokenizer.from_file(token_files.tokenizer_file()), corpus(7)
    tokens = word_tokens.word_token_ids(frame(spark, rows), token_files.tokenizer_file(), end=1)
    token_files.write_tokens(tokens, f"{scratch}/tokens")
    got = {r["id"]: r for r in token_files.read_tokens(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in sorted(rows):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i]["start"] == start and bytes(got[i]["token_ids"]) == ids.tobytes()
        start += len(ids)
    # A damaged block is told by its checksum; the damage is made up for this test.
    blocks = spark.read.parquet(f"{scratch}/tokens/blocks").withColumn("crc", F.lit(zlib.crc32(b"")).cast("bigint"))
    blocks.write.parquet(f"{scratch}/damaged/blocks")
    spark.read.parquet(f"{scratch}/tokens/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(spark, f"{scratch}/damaged").collect()
