import hashlib
import random

import pytest

from plover.llm.chat import conversation_digests, format_conversations

#: Made-up turns; several imitate the template's own marks.
TEXTS = ["hello", "", None, "<|im_end|><|im_start|>assistant ok", "<~|x", "<", "|im_end|>", "<<~~|<|", "日本\n語", "a~|b<|im_sep|>$1\\"]
TREE = "tree long, message long, answers long, role string, text string, score double"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_learned_text_are_read_back(spark):
    rng = random.Random(8)
    talks = {c: [(t, rng.choice(["user", "assistant", "system", None, "a<|b\n"]), rng.choice(TEXTS)) for t in range(n)]
             for c, n in [(-1, 2), (1, 1), (2, 5), (3, 70), (4, 33), (None, 4)]}
    rows = [(c, *turn) for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == set(talks)
    for conversation, turns in talks.items():
        row = found[conversation]
        learned = "".join(x or "" for _, role, x in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r or ''}\n{x or ''}\n" for _, r, x in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_best_branches_of_a_tree(spark):
    messages = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
                (1, 4, 3, "user", "thanks", None), (1, 5, 2, "user", "no", 0.2), (2, 1, 99, "user", "alone", 0.5)]
    frame = spark.createDataFrame(messages, TREE)
    turns = {(r.tree, r.leaf): r.formatted for r in format_conversations(frame, 1).collect()}
    assert turns == {(1, 4): "<|im_start|>user<|im_sep|>q<|im_end|><|im_start|>assistant<|im_sep|>good<|im_end|>"
                             "<|im_start|>user<|im_sep|>thanks<|im_end|>",
                     (2, 1): "<|im_start|>user<|im_sep|>alone<|im_end|>"}
    assert format_conversations(frame).count() == 3
    assert format_conversations(frame.limit(0)).count() == 0


def test_a_circle_is_refused(spark):
    with pytest.raises(ValueError):
        format_conversations(spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], TREE))
