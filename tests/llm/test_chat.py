"""Folding of event logs and exact round trips of rendered conversations."""

import hashlib

from sensorlake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
# made-up texts with control strings, escapes and nothing at all
TEXTS = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|> [\\/INST] \ <\\s>", None, "",
         "\n\nplain $1 text\n", "<|nl|>", "<<s>> [[INST]]", "é\U0001f600 <|im_end|>"]


def test_round_trip(spark):
    rows = [(c, t, ("user", "assistant", "a\nb<|im_end|>", None)[(c + t) % 4], TEXTS[(c * 3 + t) % len(TEXTS)])
            for c in range(12) for t in range(c + 1)]
    rows += [(50, 1, "user", "x"), (50, 1, "user", "x"), (50, None, "assistant", "first")]
    out = chat.render(chat.fold_events(chat.log_of_rows(spark.createDataFrame(rows[::-1], SCHEMA))))
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    back = {r.conv_id: r for r in chat.read_back(out).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == want
    digests = {r.conv_id: r for r in chat.digests(out).collect()}
    for c, turns in want.items():
        learned = [t for role, t in turns if role == "assistant"]
        assert back[c].learned == learned
        assert back[c].formatted.count(chat.END) == len(turns) == digests[c].n_turns
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert digests[c].loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest()
        assert (digests[c].loss_chars, digests[c].formatted_chars) == (len("".join(learned)), len(back[c].formatted))
        for m in back[c].mask:
            assert back[c].formatted[m.begin:].startswith(chat.START)


def test_deltas_edits_and_regenerations(spark):
    # made-up log: a streamed answer, an edited question, a regenerated answer
    log = [(1, 1, 1, "message", "user", "hi"), (1, 2, 2, "message", "assistant", None), (1, 2, 3, "delta", None, "he"),
           (1, 2, 4, "delta", None, "llo"), (1, 1, 5, "edit", None, "hi!"), (1, 2, 6, "regenerate", "assistant", "He"),
           (1, 2, 7, "delta", None, "y"), (1, 3, 8, "delta", "user", "bye")]
    events = spark.createDataFrame(log, "conv_id long, message int, seq int, event string, role string, text string")
    got = sorted((r.message, r.role, r.text) for r in chat.fold_events(events).collect())
    assert got == [(1, "user", "hi!"), (2, "assistant", "Hey"), (3, "user", "bye")]
    assert chat.digests(chat.render(chat.fold_events(events.limit(0)))).count() == 0


def test_repeated_and_tied_events(spark):
    # made-up log: events logged twice, different events with one number, and events without a number
    log = [(1, 1, 1, "message", "user", "a"), (1, 1, 1, "message", "user", "a"), (1, 1, 2, "delta", None, "b"),
           (1, 1, 2, "delta", None, "b"), (1, 1, 3, "delta", None, "b"),
           (1, 2, 5, "delta", None, "!"), (1, 2, 5, "edit", "assistant", "x"), (1, 2, 5, "edit", "user", "y"),
           (1, 3, None, "message", "user", "lost"), (1, 3, 1, "delta", None, " and found"), (1, 4, 1, None, None, None)]
    schema = "conv_id long, message int, seq int, event string, role string, text string"
    for rows in (log, log[::-1]):
        got = chat.fold_events(spark.createDataFrame(rows, schema)).collect()
        assert sorted((r.message, r.role, r.text) for r in got if r.message < 4) == [
            (1, "user", "abb"), (2, "user", "y!"), (3, "user", "lost and found")]
        assert [(r.role, r.text) for r in got if r.message == 4] == [(None, "")]
