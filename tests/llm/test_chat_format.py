"""Chat formatting: exact round trips. All turns are made up for the test."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from plantrack.llm.chat_format import CONTROL, PARTS, conversation_digests, escape, format_conversations, format_turns, read_turns, unescape

TEXT = st.lists(st.sampled_from([*CONTROL, "\\", "<", "|", "<|", ">", "[", "/INST]", "a", "\n", "é", " ok "])).map("".join)


@given(TEXT)
def test_escaping_is_reversible_and_complete(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(TEXT, TEXT)))
def test_turns_read_back(turns):
    made = format_turns([{"role": r, "parts": [{"kind": "text", "text": t}]} for r, t in turns])
    assert read_turns(made["formatted"]) == turns


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, **k: {"kind": kind, **k}
    turns = [
        (1, 1, "assistant", [part("text", text="A <|image|> you say")]),
        (1, 0, "user", [part("image", reference="a.png", width=57, height=28), part("text", text="?"),
                        part("audio", reference="b.wav", seconds=1.5), part("document", reference="c", pages=2), part("odd"), None]),
        (2, None, None, None),
    ]
    df = spark.createDataFrame(turns, f"conv_id int, turn int, role string, parts {PARTS}")
    one, two = format_conversations(df).orderBy("conv_id").collect()
    assert one.formatted == (
        "<|im_start|>user\n<|image|>?<|audio|><|document|><|file|><|im_end|>\n"
        "<|im_start|>assistant\nA <\\|image|> you say<|im_end|>\n"
    )
    assert [(a.kind, a.reference, a.tokens) for a in one.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c", 1600), ("odd", None, 0)
    ]
    assert [one.formatted[a.start :].split(">")[0] for a in one.attachments] == ["<|image|", "<|audio|", "<|document|", "<|file|"]
    assert one.attachment_tokens == 1641
    assert [one.formatted[s.start : s.end] for s in one.loss] == ["A <\\|image|> you say"]
    assert (two.formatted, two.loss) == ("<|im_start|>\n<|im_end|>\n", [])


def test_digests(spark):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = [(5, 1, "assistant", "é</s>"), (5, 0, "user", None), (5, 2, "assistant", "ok"), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    none, five = sorted(conversation_digests(df).collect(), key=lambda r: r.conv_id or 0)
    assert tuple(five)[:5] == (5, 3, sha("user\n\nassistant\né</s>\nassistant\nok\n"), 7, sha("é</s>ok"))
    assert tuple(none)[:4] == (None, 1, sha("user\nx\n"), 0)
    assert conversation_digests(df.limit(0)).collect() == []
