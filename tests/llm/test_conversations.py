"""The prefix tree of conversations and their repair against brute force, on made-up turns."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regimeframe.llm import conversation_trie
from regimeframe.llm.conversation_repair import repair_conversations, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, path string, step int"


@pytest.fixture(scope="module")
def turns():
    """Made-up turns with shared beginnings, gaps, repeats, nulls, long and giant conversations."""
    rng = random.Random(8)
    rows = []
    for conv in range(300):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Hello.", "Yes?", "No", " ", "", "Go on!", f"{rng.randint(0, 9)}."])
            if rng.random() < 0.9:
                rows.append((conv, turn, role, text))
    rows += [(400, turn, ["user", "assistant"][turn % 2], f"turn {turn}.") for turn in range(3_000)]
    rows += [(401, None, "system", "Be kind."), (401, 0, None, None), (401, 2, "tool", "x" * 50_000), (401, 2, "user", "Hi."), (None, 1, "user", "?")]
    rows += [(402, 0, "system", "Be kind.")] * 2
    return rows


@pytest.fixture(scope="module")
def table(spark, turns):
    return spark.createDataFrame([(*row, "x", 1) for row in turns], SCHEMA).repartition(5)


def _ordered(turns) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(rows) for conv, rows in found.items()}


@pytest.mark.parametrize("step_bits", [2, 10])
def test_trie_equals_brute_force(spark, table, turns, monkeypatch, step_bits):
    monkeypatch.setattr(conversation_trie, "STEP_BITS", step_bits)
    # Turns of equal number are ordered by a digest, so they need distinct roles here.
    convs = {conv: [row[2:] for row in rows] for conv, rows in _ordered(turns).items()} | {-5: []}
    nodes, children = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            nodes[tuple(convs[conv][:depth])].append(conv)
    totals, expected = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        members = nodes[node]
        leaves = sum(totals[child][0] for child in children[node]) or 1
        saved = sum(totals[child][1] for child in children[node]) + (len(members) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = leaves, saved
        parent = nodes[node[:-1]][0] if node else None
        if node:
            children[node[:-1]].append(node)
        expected[members[0], len(node)] = (parent, len(members), len(children[node]), leaves, saved)
    trie = conversation_trie.conversation_trie(table, spark.createDataFrame([(-5,), (None,)], "conv_id long"))
    found = trie.nodes.collect()
    assert len(found) == len(expected)
    assert {(row.conv_id, row.depth): tuple(row)[2:] for row in found} == expected

    ends = defaultdict(set)
    for conv, rows in convs.items():
        ends[nodes[tuple(rows)][0], len(rows)].add(conv)
    got = defaultdict(set)
    for row in trie.ends.collect():
        got[row.conv_id, row.depth].add(row.member)
    assert got == ends


def test_trie_without_conversations(table):
    trie = conversation_trie.conversation_trie(table.limit(0))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns by a search through all edits, cheapest and alphabetically first ones first."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    faults, seen = [], set()
    for row in rows:
        text = row[1].strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not text else "duplicate" if row in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(row)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, place, last, out = heapq.heappop(queue)
        if place == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        if (place, last) in done:
            continue
        done.add((place, last))
        new = follows[last]
        heapq.heappush(queue, (cost + 2, edits + "I", place, new, (*out, f"{names[new]}:")))
        if place < len(rows):
            role, text = rows[place]
            heapq.heappush(queue, (cost + 3, edits + "D", place + 1, last, out))
            if faults[place] in (None, "truncated"):
                extra = cost + (faults[place] == "truncated")
                heapq.heappush(queue, (extra + 2, edits + "R", place + 1, new, (*out, f"{names[new]}:{text}")))
                if role[:1] == new or (not last and role[:1] == "s"):
                    heapq.heappush(queue, (extra, edits + "K", place + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("held_chars", [500, 32_000_000])
def test_repairs_equal_a_search_through_all_edits(table, turns, held_chars):
    repairs = repair_conversations(table, held_chars=held_chars)
    found = defaultdict(list)
    for row in repairs.orderBy("conv_id", "step").collect():
        found[row.conv_id].append(row)
    short = {conv: rows for conv, rows in _ordered(turns).items() if len(rows) < 100}
    for conv, rows in short.items():
        cost, edits, out = _cheapest([row[2:] for row in rows])
        assert (sum(row.cost for row in found[conv]), "".join(row.edit for row in found[conv])) == (cost, edits)
        assert [f"{row.role}:{row.text}" for row in found[conv] if row.edit != "D"] == out
    assert {row.edit for row in found[400]} == {"K"} and len(found[400]) == 3_000


def test_repair_summary(spark, table):
    summary = {row.conv_id: row for row in repair_summary(repair_conversations(table)).collect()}
    assert len(summary) == table.where("conv_id is not null").select("conv_id").distinct().count()
    odd = summary[401]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated) == (1, 1, 0, 1)
    assert (summary[402].duplicate, summary[402].audit, summary[402].cost) == (1, "DD", 6)
    assert repair_summary(repair_conversations(table.limit(0))).count() == 0


def test_end_digests_join_members_in_order(spark):
    ends = spark.createDataFrame([(1, 0, m) for m in (10, 9, 1)] + [(2, 3, 2)], "conv_id long, depth long, member long")
    found = {(row.conv_id, row.depth): row.ends_sha256 for row in conversation_trie.end_digests(ends).collect()}
    texts = spark.createDataFrame([("1,9,10",), ("2",)], "t string").select(F.sha2("t", 256)).collect()
    assert found == {(1, 0): texts[0][0], (2, 3): texts[1][0]}
