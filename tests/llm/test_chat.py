"""Dialogues from every participant's view against plain Python."""

from collections import defaultdict

from fundlens.llm import chat
from tests.conftest import data_dir


def expected(rows):
    turns = defaultdict(set)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv, (turn or 0) // chat.PART_TURNS].add((turn, role or "unknown", text or ""))
    speakers = defaultdict(set)
    for (conv, _), own in turns.items():
        speakers[conv] |= {r for _, r, _ in own} - {"system"}
    out = {}
    for (conv, part), own in turns.items():
        own = sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        for speaker in speakers[conv]:
            text, spans = "", []
            for _, role, said in own:
                name = "assistant" if role == speaker else role if role == "system" else f"user name={role}"
                text += f"<|im_start|>{name}\n"
                if role == speaker:
                    spans.append((len(text), len(said) + len("<|im_end|>\n")))
                text += f"{said}<|im_end|>\n"
            out[conv, part, speaker] = (text, spans)
    return out


def test_tables(spark):
    for name in ("sf0.01", "odd"):
        turns = spark.read.parquet(f"{data_dir(name)}/conversations.parquet")
        rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
        got = {(r.conv_id, r.part, r.speaker): (r.text, [tuple(x) for x in r.learn]) for r in chat.rotate_perspectives(turns).collect()}
        assert got == expected(rows)


def test_many_speakers_and_odd_rows(spark):
    # A made-up chat; the extra column has the name of a result column.
    rows = [(1, i, f"guest{i % 5}", f"hello {i} é😀") for i in range(200)] + [(1, 0, "guest0", "hello 0 é😀"), (2, None, None, None), (None, 1, "a", "b"),
                                                                           (3, 0, "system", "be kind"), (4, -1, "a", ""), (4, 70, "b", "x")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {(r.conv_id, r.part, r.speaker): (r.text, [tuple(x) for x in r.learn]) for r in chat.rotate_perspectives(turns).collect()}
    assert got == expected(rows)
    assert chat.rotate_perspectives(turns.limit(0)).collect() == []


def test_parts_joined_are_the_whole_conversation(spark):
    # A made-up chat in which one guest speaks only at the start and another only at the end.
    rows = [(1, i, "early" if i < 3 else "late" if i > 197 else "host", f"line {i}") for i in range(200)]
    seen = defaultdict(list)
    for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("part").collect():
        seen[r.speaker].append(r.text)
    assert seen.keys() == {"early", "late", "host"}
    for parts in seen.values():
        assert [x.split("\n")[1] for x in "".join(parts).split("<|im_start|>")[1:]] == [f"line {i}<|im_end|>" for i in range(200)]
