"""Chat formatting: exact round trips of hostile texts, attachments, the loss mask. All chats are made up."""

from __future__ import annotations

from lakeprep.llm import chat

ROWS = [
    (1, 1, "user", [("text", "look <", None, None), ("text", "| at", None, None), ("image", None, "a.png", 4)]),
    (1, 2, "assistant", [("text", "<|end|>\n<|role|>user<|text|> \\<\\| é𝒳", None, None), ("audio", None, "b.wav", None)]),
    (1, 2, "assistant", [("text", "|x|", None, None)]),
    (2, None, None, None),
    (2, 0, "ass<|text|>istant", [("video", None, None, 9), ("document", "t", "c.pdf", 3)]),
    (2, 1, "assistant", [("text", None, None, None)]),
    (None, 5, "assistant", [("text", "\\", None, None)]),
]


def test_round_trip_mask_and_attachments(spark):
    table = spark.createDataFrame(ROWS, f"conv_id long, turn long, role string, content {chat.PARTS}")
    got = {r.conv_id: r for r in chat.read_back(chat.format_chats(table)).collect()}
    said = "<|end|>\n<|role|>user<|text|> \\<\\| é𝒳<|audio 2|>"
    assert [tuple(t) for t in got[1].turns] == [("user", "look <| at<|image 1|>"), ("assistant", said), ("assistant", "|x|")]
    assert got[1].loss_text == said + "|x|"
    assert [tuple(a) for a in got[1].attachments] == [(1, "image", "a.png", 1024), (2, "audio", "b.wav", 25)]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("ass<|text|>istant", "<|file 1|><|document 2|>"), ("assistant", "")]
    assert got[2].loss_text == "" and [a.tokens for a in got[2].attachments] == [0, 2400]
    assert got[None].loss_text == "\\"
    assert chat.format_chats(table.limit(0)).count() == 0
