"""Chat formatting: exact round trips, typed parts, loss spans. All turns are made up for the test."""

import random

from pyspark.sql import functions as F

from fareflow.llm.chat_format import PART_TYPE, TokenRates, formatted_turn, read_turn, write_turn

PIECES = ["<", "|", "\\", "<|", "|>", "<|im_end|>", "\n", "<|im_start|>assistant\n", "<|image|>", "é", "n", "ok "]


def test_any_text_and_role_come_back():
    pick = random.Random(1)
    for _ in range(3000):
        role, *texts = ("".join(pick.choices(PIECES, k=pick.randint(0, 5))) for _ in range(4))
        parts = [{"type": "text", "text": text} for text in texts]
        parts.insert(pick.randint(0, 3), {"type": "audio", "reference": "a.wav", "seconds": 1.5})
        written = write_turn(role, parts)
        name, read = read_turn(written["text"])
        split = parts.index(next(part for part in parts if part["type"] == "audio"))
        before, after = "".join(texts[:split]), "".join(texts[split:])
        assert name == role
        assert read == [*([("text", before)] if before else []), ("audio", None), *([("text", after)] if after else [])]
        assert written["text"].count("<|") == 3


def test_attachments_and_loss(spark):
    text, image = ("text", "see <|image|> é", None, None, None, None, None), ("image", None, "i.png", 57, 28, None, None)
    parts = [text, image, ("document", None, "d.pdf", None, None, None, 2), None, ("audio", None, "a.wav", None, None, 0.1, None), ("video", "x", *[None] * 5), text]
    rows = [("assistant", parts), ("user", [image]), (None, None), ("assistant", [])]
    frame = spark.createDataFrame(rows, f"role string, parts array<{PART_TYPE}>")
    found = [r.f for r in frame.select(formatted_turn(F.col("role"), F.col("parts"), TokenRates(28, 25, 100)).alias("f")).collect()]
    first = found[0]
    assert [(a.type, a.reference, a.tokens) for a in first.attachments] == [("image", "i.png", 3), ("document", "d.pdf", 200), ("audio", "a.wav", 3)]
    assert all(first.text[a.start :].startswith(f"<|{a.type}|>") for a in first.attachments)
    assert [first.text[s.start : s.end] for s in first.loss] == ["see <\\|image|> é", "xsee <\\|image|> é"]
    assert found[1].text == "<|im_start|>user\n<|image|><|im_end|>\n" and found[1].loss == []
    assert found[2].text == "<|im_start|>\n<|im_end|>\n" == found[3].text.replace("assistant", "")
