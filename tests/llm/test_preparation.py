"""Tokens, packing, chat windows, quality and address rules on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftledger.llm.chat import chat_windows, placed_turns, read_back
from shiftledger.llm.packing import pack
from shiftledger.llm.quality_classifier import agreement, classify, fit
from shiftledger.llm.quality_rules import apply_quality_rules
from shiftledger.llm.tokens import TokenCounter, token_count
from shiftledger.llm.url_filter import Rule, branch_purity, filter_urls

#: Made-up pieces that are hard on tokenizers: odd blanks, contractions, special strings, composed letters.
PIECES = ["a", "the", "  ", " ", "\n", "\t", "\xa0", "é", "'s", "12", "!", "<|endoftext|>", "　", "\x1c", "ß", "中", "\r\n", "́"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count: int) -> list[str]:
    chance = random.Random(4)
    return ["".join(chance.choices(PIECES, k=chance.randint(0, 14))) for _ in range(count)]


def test_token_counts_equal_the_library(spark):
    path = vocabulary("byte_bpe_50k.json")
    counter, library = TokenCounter(path), Tokenizer.from_file(path)
    for text in odd_texts(5000):
        assert counter.of_text(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    frame = spark.createDataFrame([(None,), ("",), ("Hello there",)], "text string")
    assert [row[0] for row in frame.select(token_count(F.col("text"), path)).collect()] == [0, 0, 2]


@pytest.mark.parametrize("length", [7, 2048])
def test_packing_round_trip(spark, length):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = [*enumerate(odd_texts(300)), (900, None), (901, ""), (902, "word " * 5000)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary("word_bpe_49k.json"), length).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.document.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.piece_length))
    for doc_id, text in rows:
        assert [i for _, ids in sorted(documents[doc_id]) for i in ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for number, own in sequences.items():
        ends = [offset + size for offset, size in sorted(own)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(own)]
        assert ends[-1] == length or number == max(sequences)


def test_chat_windows_read_back(spark):
    chance = random.Random(5)
    marks = ["\\", "<", "|", "<|", "end|>", "<|turn|>", "<\\|", "a", "é", "😀", "\n", "<|text|>", " "]
    rows = []
    for conversation in range(20):
        for turn in range(chance.randint(1, 25)):
            role = chance.choice(["user", "assistant", "<|x", None]) if turn else "system"
            rows.append((conversation, turn, role, "".join(chance.choices(marks, k=chance.randint(0, 500))) or None))
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400, history=120)
    back = {row.conv_id: row for row in read_back(windows).collect()}
    for conversation in range(20):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        assert [tuple(turn) for turn in back[conversation].turns] == own
        assert back[conversation].learned == [text for role, text in own if role == "assistant" and text]
    assert windows.groupBy("conv_id").count().agg(F.max("count")).first()[0] > 3
    assert windows.where("window > 0 and not startswith(text, '<|turn|>system')").count() == 0


def test_only_the_system_turn_lists_windows(spark):
    """In a long made-up conversation, no other turn goes to more than its own window and the next."""
    rows = [(1, turn, "user" if turn else "system", "x" * (9000 if turn == 50 else 400)) for turn in range(400)]
    turns = placed_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=700, history=120)
    widths = {row["at"]: len(row["windows"]) for row in turns.select("at", "windows").collect()}
    assert "spans" not in turns.columns and widths.pop(1) > 100 and max(widths.values()) == 2
    numbers = [row["window"] for row in turns.select(F.explode("windows").alias("window")).distinct().orderBy("window").collect()]
    assert numbers == list(range(len(numbers)))


def test_windows_keep_the_budget(spark):
    """Made-up conversations with short, long and tied turns: only a system turn with a single other one may exceed it."""
    chance = random.Random(8)
    rows = [(c, t // 2 * 2, "system" if t == 0 and c % 3 else chance.choice(["user", "assistant"]), "x" * chance.choice([0, 5, 90, 400, 1500, 5000 * (c % 7 == 0)]), 1)
            for c in range(60) for t in range(chance.randint(1, 60))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window long")
    held = defaultdict(list)
    for row in placed_turns(frame, budget=600, history=150).collect():
        for window in row.windows:
            held[row.conv_id, window].append((row.at == 1 and row.role == "system", row.span < window, row["size"]))
    assert sum(any(repeated and not system for system, repeated, _ in turns) for turns in held.values()) > 50
    for turns in held.values():
        if sum(size for *_, size in turns) > 600:
            assert sum(not system for system, *_ in turns) == 1
    assert chat_windows(frame.where("false")).count() == 0


def test_repeated_rows_count_once_in_quality_rules(spark):
    own = " ".join(f"word{chr(97 + i)}" for i in range(25))
    rows = [(k, f"This notice stands below every article of the site\n{own}", "a") for k in range(30)]
    judged = lambda found: apply_quality_rules(spark.createDataFrame(found, "doc_id long, text string, source string"))
    verdicts = lambda found: {tuple(row) for row in judged(found).select("document.doc_id", "boilerplate_chars", "kept").collect()}
    once = verdicts(rows)
    assert len(once) == 30 and once == verdicts(rows + rows[:3])


def test_quality_rules(spark):
    words = [f"word{i}" for i in range(60)]
    texts = {1: " ".join(words), 2: "say it again and again my dear friend " * 9, 3: None, 4: "too short", 5: " ".join(words[:30]) + "\n# x\n# x\n\n", 6: " ".join(words[:8] * 2 + words)}
    rows = apply_quality_rules(spark.createDataFrame([(k, t, None, 1) for k, t in texts.items()], "doc_id long, text string, source string, kept long")).collect()
    for row in rows:
        text = texts[row.document.doc_id] or ""
        found = text.split()
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_repeat_words) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(covered))
        assert row.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert row.n_dup_lines == (row.document.doc_id == 5)


def test_boilerplate_rejects_depleted_documents(spark):
    notice = "All rights reserved by the people who wrote this notice in the year 2020 and later years, see below for more about it"
    rows = [(i, f"{notice.replace('2020', str(2000 + i))}\npage {i}", "a") for i in range(30)] + [(99, notice, "b")]
    kept = {row.document.doc_id for row in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {99}


def test_boilerplate_lines_are_cut_from_the_text(spark):
    own = " ".join(f"word{chr(97 + i)}" for i in range(25))
    rows = [(i, f"Page {i} of  the site\n{own}\n\n  own line {'x' * i}\nPAGE 7 of the site", "a") for i in range(30)]
    rows += [(90, f"Page 1 of the site\n{own}", "b"), (91, None, "a")]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("document.doc_id", "text", "kept").collect()
    texts = {row.doc_id: row.text for row in found}
    assert texts == {i: f"\n  own line {'x' * i}" for i in range(30)} | {90: rows[30][1], 91: ""}


def test_url_rules_and_templates(spark):
    rules = [Rule("bad.org", "/", "block"), Rule("bad.org", "/ok/", "allow"), Rule("mixed.org", "/ads/1", "block")]
    urls = ["http://A.BAD.org/x?q=/ok/", "https://bad.org/ok/1#a", "http://notbad.org/x", None, "bad.org/x", "http://bad.org?x", *(f"http://mixed.org/ads/{i}" for i in range(10, 30))]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    found = {row.page.page_id: (row.host, row.path, row.rule, row.verdict) for row in rows}
    assert [found[i] for i in range(6)] == [
        ("a.bad.org", "/x", "bad.org/", "block"), ("bad.org", "/ok/1", "bad.org/ok/", "allow"), ("notbad.org", "/x", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("bad.org", "", None, "allow"),
    ]
    assert found[20][2:] == (None, "block")


def test_branches_are_judged_with_similar_ones(spark):
    """Made-up counts of one host; merging turns the verdict on a branch with a single blocked page, and leaves the clear ones."""
    branches = {"/a/*": (40, 10), "/b/*": (14, 6), "/c/*": (0, 1), "/d/*": (0, 30), "/e/*": (0, 0), "/a/x": (0, 1), "/": (3, 0)}
    rows = [("h", template, *counts) for template, counts in branches.items()]
    found = {row.template: row.purity for row in branch_purity(spark.createDataFrame(rows, "host string, template string, allowed long, blocked long"), 0.7, 2.0).collect()}

    pure = lambda allowed, blocked: (allowed + 1.4) / (allowed + blocked + 2)
    shape = lambda template: re.sub("^/[^/]+", "/*", template)
    for template, (allowed, blocked) in branches.items():
        group = [counts for other, counts in branches.items() if shape(other) == shape(template)]
        share = pure(*map(sum, zip(*group)))
        alike = lambda a, b: a + b > 0 and (a - (a + b) * share) ** 2 <= 3.84 * (a + b) * share * (1 - share)
        merged = [counts for counts in group if alike(*counts)]
        assert found[template] == pytest.approx(pure(*map(sum, zip(*merged))) if alike(allowed, blocked) else pure(allowed, blocked))
    assert pure(*branches["/c/*"]) < 0.5 < found["/c/*"] and found["/d/*"] < 0.5 and found["/e/*"] == pytest.approx(0.7)


def test_odd_tables_of_addresses(spark):
    rows = [(1, "http://a.org/x", "h", None), (1, "http://a.org/x", "h", None), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, host string, template string")
    found = filter_urls(frame, [Rule("a.org", "/", "block")])
    assert Counter((row.page.page_id, row.page.host, row.host, row.verdict) for row in found.collect()) == {(1, "h", "a.org", "block"): 2, (None, None, "", "allow"): 1}
    assert filter_urls(frame.where("false"), []).count() == 0


def test_classifier_on_held_out_documents(spark):
    """Trained on made-up documents, it rejects new ones with the same faults and keeps sound ones."""
    chance = random.Random(6)

    def text(kind: int) -> str:
        words = [f"{chance.choice('bcdfgh')}{chance.choice('aeiou')}{chance.choice('lmnrst')}" for _ in range(60)]
        if kind == 1:
            words = [word + "***" for word in words]
        if kind == 2:
            words[chance.randrange(60)] = words[chance.randrange(60)] = "blockhead"
        return " ".join(words)

    rows = [(i, text(kind := (i % 10 if i % 10 < 3 else 0)), kind) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kind long")
    scorer = fit(documents, documents.where("doc_id < 800").select("doc_id", (F.col("kind") == 2).cast("int").alias("toxic")))
    judged = classify(documents.where("doc_id >= 800"), scorer).select("document.kind", "kept").collect()
    right = Counter((row.kind == 0) == row.kept for row in judged)
    assert right[True] >= 0.97 * len(judged)
    assert classify(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), scorer).where("kept").count() == 2


def test_agreement_estimates_the_share_of_faults_behind_each_vote():
    """Made-up votes of labellers that miss 10, 25 and 40 % of their own fault, and half of each other's."""
    chance = np.random.default_rng(3)
    fault = chance.choice(4, 40_000, p=[0.7, 0.1, 0.1, 0.1])
    hits = np.array([[0.003, 0.003, 0.003], [0.9, 0.5, 0.5], [0.5, 0.75, 0.5], [0.5, 0.5, 0.6]])
    votes = chance.random((len(fault), 3)) < hits[fault]
    found = agreement(votes)
    for pattern in np.unique(votes, axis=0):
        own = (votes == pattern).all(axis=1)
        assert found[own].mean() == pytest.approx((fault[own] > 0).mean(), abs=0.1)


def test_classifier_without_labels_and_with_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a text", 0.5), (1, "a text", 0.5), (None, "b", None), (2, "word " * 30_000, None)], "doc_id long, text string, abusive double")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert classify(documents, fit(documents, labels.where("false"))).where("kept").count() == 4
    assert classify(documents, fit(documents.where("false"), labels)).where("kept").count() == 4
    assert classify(documents, fit(documents, labels)).count() == 4
    assert classify(documents.where("false"), fit(documents, labels)).count() == 0
