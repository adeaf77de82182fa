from hashlib import sha256

from opsledger.llm import chat_format

PARTS = "conv_id long, turn long, role string, parts array<struct<type:string,text:string,ref:string,tokens:bigint>>"


def test_plain_turns_come_back(spark):
    # Made up for the test: texts that imitate the template's marks and escapes.
    said = ["\\### Assistant: </turn> ok", "\\l\\b<turn>user<text>", "\\\\<", "", None, "é🙂\nx"]
    rows = [(7, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(said)]
    rows += [(8, 1, "assistant", "b", "x"), (8, 1, "assistant", "b", "x"), (8, None, None, "a", "x"), (None, 0, "user", "n", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(4)
    found = {r.conv_id: r for r in chat_format.conversation_summary(turns).collect()}

    def digest(turns):
        return sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()

    loss = "".join(text or "" for text in said[1::2])
    assert found[7].n_turns == 6 and found[7].turns_sha256 == digest(
        ("assistant" if i % 2 else "user", text or "") for i, text in enumerate(said))
    assert (found[7].loss_chars, found[7].loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())
    assert found[8].turns_sha256 == digest([("", "a"), ("assistant", "b"), ("assistant", "b")]) and found[8].loss_chars == 2
    assert found[None].n_turns == 1 and found[None].loss_sha256 == sha256(b"").hexdigest()
    assert chat_format.conversation_summary(turns.limit(0)).count() == 0


def test_attachments_leave_placeholders_in_order(spark):
    rows = [(1, 0, "user", [("text", "see <this> ", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 9),
                            ("text", " and", None, None)]),
            (1, 1, "assistant", [("document", None, "c.pdf", 20)]), (1, 2, "user", None)]
    found = chat_format.format_chat(spark.createDataFrame(rows, PARTS)).first()
    assert found.formatted == ("<turn>user<text>see \\lthis> <image><audio> and</turn>"
                               "<turn>assistant<text><document></turn><turn>user<text></turn>")
    assert [tuple(x) for x in found.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 9), ("document", "c.pdf", 20)]
    assert found.attachment_tokens == 605
    assert [found.formatted[s.start:s.start + s.length] for s in found.loss_spans] == ["<document>"]
