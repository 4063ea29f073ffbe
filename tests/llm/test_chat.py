import hashlib
import os
import random

import pyarrow as pa
import pytest

from tickforge.llm import chat
from tickforge.llm.pretokens import load_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string"
# Made up for the tests: texts that look like the marks of chat templates.
MARKS = ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|>", r"<\\|x|>", "<<SYS>> <</SYS>>", r"[\INST] <s", "<|im_start|>user<|im_sep|>", "<", "\\"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaped_texts_read_back_and_hold_no_mark():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices([*MARKS, "|", "s>", "[", "INST]", "/", "SYS>>", "a\n"], k=rng.randrange(8)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not any(m in safe for m in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))
        window = chat.START + chat.escape("ro<|le") + chat.ROLE_END + safe + chat.TURN_END
        assert chat.read_turns(window * 2) == [("ro<|le", text)] * 2


def test_conversations_read_back_whole(spark, tokenizer_file):
    rng = random.Random(2)
    words = lambda: " ".join(rng.choices(["one", "Zwei", "trois", "四", *MARKS], k=rng.choice([0, 3, 30, 300])))
    rows = [(conv, turn, "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", "tool"]), words())
            for conv in range(12) for turn in range(rng.choice([1, 2, 9, 60]))]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).selectExpr("*", "1 as window").repartition(3)
    windows = chat.format_windows(shuffled, tokenizer_file, budget=600, history=100)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.window_digests(windows).collect()}
    for conv in range(12):
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned))


def test_windows_keep_to_the_budget_and_repeat_context(spark, tokenizer_file):
    tokenizer = load_tokenizer(tokenizer_file)
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids) + chat.MARK_TOKENS
    rng = random.Random(3)
    turns = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"turn {i} " + "word " * rng.randrange(60)) for i in range(200)]
    turns[50] = ("user", "long " * 500)
    windows = chat.format_windows(spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], SCHEMA), tokenizer_file, 300, 80)
    at = 0
    for number, row in enumerate(windows.collect()):
        held = chat.read_turns(row.text)
        context = row.repeated - bool(number)
        assert row.window == number and held[0] == turns[0]
        if number:
            assert held[1:] == turns[at - context:at - context + len(held) - 1]
            assert sum(size(t) for _, t in held[1:1 + context]) <= 80
        fresh = len(held) - row.repeated
        assert row.n_tokens == sum(size(t) for _, t in held)
        assert row.n_tokens <= 300 or (fresh == 1 and context == 0)
        at += fresh
        if at < len(turns):  # the next turn would not have fitted
            assert row.n_tokens + size(turns[at][1]) > 300
        learned = [row.text[p.start:p.end] for p in row.loss]
        assert learned == [t for r, t in held[row.repeated:] if r == "assistant"]
    assert at == len(turns) and number > 10


def test_windows_do_not_depend_on_how_rows_arrive(tokenizer_file):
    rng = random.Random(4)
    rows = [(conv, "user", "word " * rng.randrange(90)) for conv in (1, 2, None) for _ in range(50)]
    def made(size):
        parts = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + size]), (pa.int64(), pa.string(), pa.string()))],
                                            ["conv_id", "role", "text"]) for i in range(0, len(rows), size)]
        return [row for batch in chat._windows(iter(parts), tokenizer_file, 300, 80) for row in batch.to_pylist()]
    assert made(1) == made(7) == made(150)


def test_nulls_repeated_rows_and_empty_tables(spark, tokenizer_file):
    rows = [(None, 1, None, None), (None, None, "user", "first"), (3, 1, "assistant", "a"), (3, 1, "assistant", "a")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r.turns_sha256 for r in chat.window_digests(chat.format_windows(frame, tokenizer_file)).collect()}
    assert found == {None: digest("user\nfirst\n\n\n"), 3: digest("assistant\na\n" * 2)}
    assert chat.window_digests(chat.format_windows(frame.limit(0), tokenizer_file)).count() == 0
