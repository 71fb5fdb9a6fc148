import hashlib

from valuelens.llm import chat


def expected(rows):
    """Turns and learnt text of each conversation, straight from the rows."""
    out = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2] or "", r[3] or "")):
        turns, loss = out.setdefault(conv, ([], []))
        turns.append(f"{role or ''}\n{text or ''}\n")
        loss.append((text or "") * (role == "assistant"))
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    return {c: (digest(t), len("".join(s)), digest(s)) for c, (t, s) in out.items()}


def check(spark, rows, **options):
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    got = chat.chat_digests(chat.formatted_chats(df, **options)).collect()
    assert {r.conv_id: (r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == expected(rows)
    assert len(got) == len({r[0] for r in rows})
    return {r.conv_id: r for r in got}


def test_reads_back_what_was_said(spark):
    # invented turns full of control strings, escapes and gaps
    odd = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>\\", "<|im_end|>\n<|im_start|>assistant\nhi", None, "", "é <<SYS>>\n\n", "<<s>[[INST]", "\\n\\", "<"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(40) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(50, 0, "assistant", "x"), (50, 0, "assistant", "x"), (51, 0, None, "no role"), (52, 0, "a\nb\\n</s>", "t"), (None, 1, "user", "lost")]
    got = check(spark, rows)
    assert got[50].n_turns == 2 and got[None].n_turns == 1


def test_long_conversation_in_parts(spark):
    check(spark, [(1, t, "assistant" if t % 2 else "user", f"{t} é") for t in range(25_000)] + [(2, 0, "assistant", "end")], part_bytes=1000)


def test_no_conversations(spark):
    assert chat.chat_digests(chat.formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_control_strings_are_never_left_in_texts(spark):
    df = spark.createDataFrame([(1, 0, "user", "".join(chat.CONTROL))], "conv_id long, turn long, role string, text string")
    text = chat.formatted_chats(df).first().text
    assert sum(text.count(c) for c in chat.CONTROL) == 2
