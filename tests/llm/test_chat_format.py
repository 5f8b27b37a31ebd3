from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.llm import chat_format

#: Made-up texts that hold marks of the template, whole, nested, broken off or escaped.
TEXTS = ["", "\\", "<s>", "<\\s>", "<\\\\s>", "[INST][/INST]", "<<SYS>>", "<", "<<", "<<<SYS>>", "a<<ROLE>>x<<TEXT>>y<</ROLE>>", "</", "$1", None, "é🎉<s"]


def test_texts_come_back_as_they_were(spark):
    pairs = [(a, b) for a in TEXTS for b in TEXTS]
    rows = [(k, n, role, text) for k, (a, b) in enumerate(pairs) for n, (role, text) in enumerate([("user", a), ("assistant", b), (a, b)])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = defaultdict(list)
    for k, _, role, text in rows:
        want[k].append((role or "", text or ""))
    formatted = chat_format.format_conversations(turns)
    got = formatted.select("conv_id", "segments", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    assert all(sum(s.loss for s in r.segments) == 1 for r in got)


def test_order_of_roles(spark):
    orders = {"ua": True, "sua": True, "uaua": True, "u": False, "au": False, "uua": False, "us": False, "sa": False, "uax": False}
    names = {"u": "user", "a": "assistant", "s": "system", "x": None}
    rows = [(k, n, names[c], "text") for k, order in enumerate(orders) for n, c in enumerate(order)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.format_conversations(turns).orderBy("conv_id").collect()
    assert [r.valid for r in got] == list(orders.values())


def test_ties_nulls_and_empty_table(spark):
    turns = spark.createDataFrame([(None, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert got[1].n_turns == 3 and got[None].n_turns == 1
    assert chat_format.format_conversations(turns.where("false")).count() == 0
