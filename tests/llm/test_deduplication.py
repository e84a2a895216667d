"""Passages, substrings, near copies and benchmark items against brute force on small rows."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from shiftledger.llm import near_duplicates as near_duplicates_module
from shiftledger.llm.components import connected
from shiftledger.llm.decontamination import find_items
from shiftledger.llm.exchange import into_blocks
from shiftledger.llm.near_duplicates import near_duplicates
from shiftledger.llm.passages import COVERS, remove_repeated_passages
from shiftledger.llm.substrings import remove_repeated_substrings

SCHEMA = "doc_id long, text string, block string, n_words long"
LAST = 1 << 70


def made_up_rows(seed: int) -> list[tuple]:
    """Invented texts that copy parts of each other, with nulls, blanks, repeated rows and long repeats among them."""
    chance = random.Random(seed)
    rows = []
    for i in range(120):
        words = [chance.choice("ab cd éf gh ij kl mn op qr st".split()) + chance.choice("xyz") for _ in range(chance.randint(0, 60))]
        if rows and i % 3 == 0:
            source = (chance.choice(rows)[1] or "").split()
            at = chance.randint(0, len(source))
            words[5:5] = source[at : at + chance.randint(0, 50)]
        rows.append((i, chance.choice([" ", "\n", "  "]).join(words), "b", None))
    rows += [(200, None, None, 1), (201, "", "b", 1), (202, " \t ", "b", 1), (203, "w " * 300, "b", 1), (204, "ab" * 90, "b", 1)]
    return [*rows, rows[7], rows[7], (None, rows[9][1], "b", 2)]


def test_difference_covers_align_any_two_positions():
    for period, cover in COVERS.items():
        for i, j in product(range(period), repeat=2):
            assert any((i + k) % period in cover and (j + k) % period in cover for k in range(period))


@pytest.mark.parametrize("window", [3, 13])
def test_passages_match_brute_force(spark, window):
    rows = made_up_rows(1)
    order = lambda doc_id: LAST if doc_id is None else doc_id
    first = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, LAST), order(doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        kept = [True] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < order(doc_id):
                kept[i : i + window] = [False] * window
        expected[doc_id, len(words), kept.count(False), " ".join(w for w, k in zip(words, kept) if k)] += 1
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).select("document.doc_id", "n_words", "n_removed", "text").collect()
    assert Counter((d, n, r, " ".join(t.split())) for d, n, r, t in found) == expected


@pytest.mark.parametrize("window", [7, 33])
def test_substrings_match_brute_force(spark, window):
    rows = made_up_rows(2)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    held = Counter(text[i : i + window] for _, text in texts for i in range(len(text) - window + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if held[text[i : i + window]] > 1:
                gone[i : i + window] = b"x" * window
        expected[doc_id, len(text), gone.count(b"x"), len([s for s in gone.split(b"\0") if s]), bytes(c for c, g in zip(text, gone) if not g)] += 1
    found = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), window).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert Counter((*row[:4], bytes(row.kept)) for row in found.collect()) == expected


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("neighbours", [True, False])
def test_near_duplicates_match_brute_force(spark, monkeypatch, neighbours):
    """Every link is found, also where no two signatures of linked texts are neighbours."""
    if not neighbours:
        search = near_duplicates_module.candidates
        monkeypatch.setattr(near_duplicates_module, "candidates", lambda nodes: search(nodes.limit(0)))
    chance = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{chance.randint(0, 400)}" for _ in range(chance.randint(3, 120))]
        for _ in range(chance.randint(1, 8)):
            copy = list(base)
            for _ in range(chance.randint(0, 3)):
                copy[chance.randrange(len(copy))] = f"n{chance.randint(0, 99)}"
            texts.append(" ".join(copy))
    rows = [(i * 3 % 101, text) for i, text in enumerate(texts)] + [(500, None), (501, " "), (502, texts[0].upper()), (None, texts[4])]
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in product(range(len(rows)), repeat=2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    lowest = {g: min((LAST if d is None else d) for (d, _), own in zip(rows, group) if own == g) for g in set(group)}
    expected = Counter((d, len(s), lowest[g], d == lowest[g]) for (d, _), s, g in zip(rows, sets, group))
    assert Counter(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected


@pytest.mark.parametrize(("own", "changed"), [(40, 15), (26, 13)])
def test_near_copies_among_texts_from_one_template(spark, own, changed):
    """Of 3,000 made-up texts of 200 words, all but the last ``own`` from one template, 300 have a near copy."""
    chance = random.Random(own)
    fresh = lambda count: [f"w{chance.randrange(10**9)}" for _ in range(count)]
    texts = [[*(f"t{i}" for i in range(200 - own)), *fresh(own)] for _ in range(3000)]
    texts += [[*text[:-changed], *fresh(changed)] for text in texts[:300]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    sets = [shingles(text) for _, text in rows]
    expected = {i: i for i in range(len(rows))}
    for i, j in combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j]) if texts[i][200 - own] == texts[j][200 - own] else 196 - own
        if 100 * common >= 85 * (2 * 196 - common):
            expected[j] = expected[i]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert sum(i != j for i, j in expected.items()) == 300
    assert {row.doc_id: row.component_id for row in found.collect()} == expected


def test_groups_within_one_template_stay_apart(spark):
    """Made-up texts of 1,000 words: 860 shared by all, 65 by groups of 150, 75 of their own."""
    texts = [" ".join([*(f"t{i}" for i in range(860)), *(f"g{n // 150}-{i}" for i in range(65)), *(f"o{n}-{i}" for i in range(75))]) for n in range(3000)]
    texts = [(n, text) for n, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), percent=85)
    assert {row.doc_id: row.component_id for row in found.collect()} == {n: n // 150 * 150 for n, _ in texts}


def test_rows_without_doc_id_are_grouped_by_their_own_texts(spark):
    rows = [(None, f"{i // 2} " + " ".join(f"w{i // 2}-{j}" for j in range(40)) + " x" * (i % 2)) for i in range(400)]
    found = near_duplicates(spark.createDataFrame([*rows, (5, rows[0][1])], "doc_id long, text string"))
    assert Counter((row.component_id, row.kept) for row in found.collect()) == {(5, False): 2, (5, True): 1, (None, True): 398}


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in connected(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_benchmark_items_are_found_despite_edits(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    edited = item.replace("four ", "").replace("ten", "TEN!!").replace("twelve", "dozen")
    rows = [(1, f"Before. {item} after"), (2, f"x y z {edited} x"), (3, "one two three four five and nothing else of it"), (4, None), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "...")], "item_id long, text string")
    found = find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {tuple(row) for row in found.select("doc_id", "item_id", "edits").collect()} == {(1, 7, 0), (2, 7, 2), (None, 7, 0)}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_passages(empty), remove_repeated_substrings(empty), near_duplicates(empty), find_items(empty, benchmark)):
        assert result.count() == 0


def test_rows_without_doc_id_are_dealt_over_the_blocks(spark):
    rows = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    sizes = [row["count"] for row in into_blocks(rows, 8).groupBy("block").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 100
