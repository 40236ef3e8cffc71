"""Chat records and web archives: exact round trips."""

import base64
import hashlib
import json

from deskhouse.llm import chat, warc
from deskhouse.session import new_workspace

# Made-up turns; some imitate the template's control strings.
TEXTS = ["hi", "", "<|im_end|>\n<|im_start|>assistant ok", "a <\\| b <\\\\| <", "tab\there \\n", "🙂 <<|im_end|>"]


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "score": 3},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"}, {"instruction": "q", "output": "a"}, {"question": "q", "answer": "a"}]
    rows = [(json.dumps(r), 1) for r in records] + [('{"other": 1}', 2), ("not json", 2), (None, 2)]
    found = chat.canonical_turns(spark.createDataFrame(rows, "record string, layout int")).collect()
    turns = [[(t.role, t.text) for t in r.turns] for r in found]
    assert turns == [[("user", "q"), ("assistant", "a")]] * 5 + [[]] * 3
    assert [r.layout for r in found][5:] == [None] * 3


def test_formatted_turns_read_back():
    for role in ("user", "assistant", "odd\nrole\\", "<|im_end|>"):
        for text in TEXTS:
            formatted, start, end = chat.format_turn(role, text)
            assert formatted.count(chat.END) == 1
            assert list(chat.read_formatted(formatted * 2, [(start, end)]))[0] == \
                (role, text, text if role == "assistant" else "")


def test_conversation_digests(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TEXTS[(c + t) % 6]) for c in range(5) for t in range(7)]
    rows += [(9, 0, None, None), (None, 0, "user", "x")]
    found = {r.conv_id: r for r in chat.summarise_formatted(
        spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    for conv in (*range(5), 9, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        own = found[conv]
        assert own.n_turns == len(turns) and own.loss_chars == len(learned)
        assert own.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert own.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_archive_round_trip(spark):
    html = ["<p>é</p>", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "", None, "<p>é</p>", "same", "same", "same", "x" * 100_000]
    rows = [(i, f"http://example.com/{i} a", h, "kept out") for i, h in enumerate(html)] + [(None, None, "lone", "")]
    path = new_workspace(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(rows)
    found = {c.capture_id.split(":")[2]: c for c in captures}
    for page, _, text, _ in rows:
        own, body = found["" if page is None else str(page)], (text or "").encode()
        last = max((i for i, _, h, _ in rows if (h or "") == (text or "") and i is not None), default=None)
        assert own.request.record_type == "request" and own.metadata.payload_bytes == len(body)
        assert own.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if page == last:
            assert own.response.record_type == "response" and bytes(own.response.payload) == body
        else:
            assert own.response.record_type == "revisit" and own.response.refers_to_id.split(":")[2] == str(last)


def test_large_payloads_only_are_revisited(spark):
    path = new_workspace(spark, "archive-test")
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, least_bytes=5)
    kinds = {c.capture_id.split(":")[2]: c.response.record_type
             for c in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}
