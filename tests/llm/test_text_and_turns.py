"""Fill-in-the-middle texts, token counts of huge documents and repaired conversations against plain restatements."""

import hashlib
import heapq
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece

from callpulse.llm import conversation_repair, fill_middle, jobs, token_counts, window_dedup

DOCS = "doc_id bigint, text string, n string, form string, n_tokens string"
SPACES = "\x20\x09-\x0D"


def made_up_texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, white space only, markers, wide characters, long words and one of more than a megabyte."""
    drawn = random.Random(5)
    texts = [None, "", " ", " \n\t ", "one", " one", "one ", "a <P> b c", "x<S>", "<M", "𝄞 ñandú  ö  <", "▁a ▁b", "<s> hi </s>", "w" * 3000 + " b c"]
    texts += ["".join(drawn.choices("ab ñ日.\n\t<P>", k=drawn.randint(1, 400))) for _ in range(80)]
    texts += [texts[-1], " ".join("".join(drawn.choices("aeinst", k=drawn.randint(1, 9))) for _ in range(230_000))]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in texts.items()], DOCS).repartition(3)


def test_fill_in_middle(spark, docs, texts):
    made = fill_middle.fill_in_middle(docs)
    found = {r["doc_id"]: r for r in made.select("*", fill_middle.restored(made.output, made.form).alias("restored")).collect()}
    assert found.keys() == texts.keys() and {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in texts.items():
        text, row = text or "", found[i]
        tokens = re.findall(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+", text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            want = ("plain", None, None, text)
        elif h4 % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["restored"]) == (len(tokens), text)
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == want
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("steps", [[1] * 5000, [0, 1000, 3], [5], [], list(np.random.default_rng(1).integers(0, 2000, 3000)), [1] * 900 + [300] * 900])
def test_rank_index_finds_every_boundary(steps):
    offsets = np.concatenate([[7], 7 + np.cumsum(np.array(steps, dtype=np.int64))])
    index = fill_middle.RankIndex.fit(offsets)
    ranks = np.arange(len(offsets))
    assert (index[ranks] == offsets).all()
    assert np.abs(index.predict(ranks) - offsets).max() <= fill_middle.MAX_ERROR


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk, overlap", [(token_counts.CHUNK_CHARS, token_counts.OVERLAP_CHARS), (50, 2), (7, 1)])
def test_token_counts(spark, docs, texts, model_file, chunk, overlap):
    if chunk < 100:  # made for huge chunks: with tiny ones the longest text would take long
        docs = docs.where("length(text) < 10000 OR text IS NULL")
        texts = {i: t for i, t in texts.items() if len(t or "") < 10000}
    plain = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(spark, docs, model_file, chunk, overlap).collect()}
    assert found == {i: (len((t or "").encode()), len(plain.encode(t or ""))) for i, t in texts.items()}
    assert token_counts.token_counts(spark, docs.limit(0), model_file).count() == 0


def test_overlaps_widen_until_a_boundary_is_stable(model_file):
    counter = token_counts.Counter(model_file, chunk=10, overlap=2)
    for text in ("e" * 500, "e" * 90 + " " + "n" * 90 + " a b", " " * 200 + "x", "日本" * 60, "a" * 12 + "." * 40):
        assert counter.counts([text]) == [len(counter.model.encode(text))]


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest (cost, audit) for turns (initial, must go, truncated), by a search over how far one is and which role came last."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        steps = [(2, "I", i, after.get((last, role))) for role in "ua"]
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            steps.append((3, "D", i + 1, last))
            if not must_go:
                steps += [(truncated, "K", i + 1, after.get((last, initial)))] + [(2 + truncated, "R", i + 1, after.get((last, role))) for role in "ua"]
        for more, edit, at, role in steps:
            if role is not None:
                heapq.heappush(queue, (cost + more, audit + edit, at, role))


def restated(rows: list[tuple]) -> dict:
    """What is wrong with one conversation's turns (turn, role, text), and its repair."""
    rows = sorted(rows, key=lambda r: [(x is not None, x or "") if not isinstance(x, int) else (True, x) for x in r])
    seen, counts, parsed = set(), defaultdict(int), []
    for _, role, text in rows:
        bare = re.sub(f"[{SPACES}]+$", "", text or "")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] += 1
        parsed.append(((role or " ")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest(parsed)
    lines, i, last = [], 0, ""
    for edit in audit:
        if edit in "KR" and edit == "K":
            lines.append(f"{rows[i][1]}:{rows[i][2]}")
            last = parsed[i][0]
        elif edit != "D":
            last = "a" if last == "u" else "u"
            lines.append(f"{ {'u': 'user', 'a': 'assistant'}[last] }:{rows[i][2] if edit == 'R' else ''}")
        i += edit != "I"
    numbers = {r[0] for r in rows} - {None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": counts["blank"], "duplicate": counts["duplicate"], "truncated": counts["truncated"],
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(parsed, parsed[1:])), "cost": cost, "audit": audit, "sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def made_up_turns() -> dict[int, list[tuple]]:
    """Made-up chats: random roles and faults, null and equal turn numbers, and conversations of several blocks of turns."""
    drawn = random.Random(11)
    texts = ["Hi.", "Yes!", "no", " ", "", None, "What? ", "Fine. \n", "a\nb.", "10.5"]
    roles = ["system", "user", "assistant", "user", "assistant", None, "tool", "", "User"]
    chats = {i: [(drawn.choice([None, *range(8)]), drawn.choice(roles), drawn.choice(texts)) for _ in range(drawn.randint(1, 12))] for i in range(150)}
    chats[500] = [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(900)]
    chats[501] = [(k, drawn.choice(roles), f"{drawn.randint(0, 600)}{drawn.choice('.?,')}") for k in range(1300)]
    chats[502] = [(k, "user", f"{k}!") for k in range(600)]
    chats[503] = [(1, "user", "Same.")] * 700
    return chats


def test_conversation_repair(spark):
    chats = made_up_turns()
    rows = [(i, *turn, "clash", 1) for i, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string, audit int").repartition(3)
    pieces = conversation_repair.repaired_conversations(turns)
    found = {r["conv_id"]: r.asDict() for r in conversation_repair.repair_reports(pieces).collect()}
    assert found.keys() == chats.keys()
    for i, chat in chats.items():
        assert found[i] == {"conv_id": i} | restated(chat), i
    rows = pieces.where("conv_id = 501").orderBy("piece").collect()
    assert len(rows) > 1 and "".join(r["audit"] for r in rows) == found[501]["audit"]
    roles = "".join(turn["role"][0] for r in rows for turn in r["turns"])
    assert re.fullmatch("(s?(ua)+)?", roles)
    assert conversation_repair.repair_reports(conversation_repair.repaired_conversations(turns.limit(0))).count() == 0


def test_queries_return_a_row_per_document(spark, sf001):
    ids = spark.read.parquet(f"{sf001}/documents.parquet").count()
    made = jobs.fill_in_middle(spark, sf001)
    assert made.count() == ids and made.where("form <> 'plain'").count() > ids / 4
    assert jobs.document_tokens(spark, sf001).where("n_tokens > 0").count() > ids / 2


def test_cut_passages_leave_the_layout(spark):
    # made-up notes that share twenty words
    shared = " ".join(f"shared{i}" for i in range(20))
    texts = {1: f"first\n{shared}", 2: f"def f():\n    return 1\n\n{shared}\n\n\t- item  two\n", 3: f"  {shared}  \n", 4: "own\n\n  words", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in window_dedup.remove_repeats(spark, docs, layout=True).collect()}
    assert found == {1: (0, texts[1]), 2: (20, "def f():\n    return 1\n\n\n\n\t- item  two\n"), 3: (20, "    \n"), 4: (0, texts[4]), 5: (0, "")}


def test_passages_are_tested_at_eight_words(spark):
    # four words in common, eight in common, and thirteen: only the last go, and the first do not reach the second test
    one = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(one)), (2, " ".join(f"x{i}" for i in range(15)) + " " + " ".join(one[:4]) + " " + " ".join(f"y{i}" for i in range(15))),
            (3, " ".join(f"p{i}" for i in range(15)) + " " + " ".join(one[10:18]) + " " + " ".join(f"q{i}" for i in range(15))), (4, " ".join(one[20:33]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for levels in ((4, 8), (4,), (8,)):
        assert [tuple(r) for r in window_dedup.removable(spark, docs, levels=levels).collect()] == [(4, [0], [13])]
