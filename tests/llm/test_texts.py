import hashlib
import random
import re

from pyspark.sql import functions as F

from obitus.llm.decontamination import contaminated_documents, template_words, without_benchmark
from obitus.llm.personal import find_personal_data, mask_personal_data, running_sums

ITEM = "Anna walks 12 km to the market. There she buys 3 apples, and then Anna gives one of them to her old friend Bob."
FILL = "nothing here is of any interest to a reader who looks for questions and answers "


def test_template_words_keep_their_places(spark):
    text = "Then Bob drove 3.5 km, paid 12 euros. Well-known 3a4 ÉTÉ“x”!"
    frame = spark.createDataFrame([(text,), ("",), (None,)], "t string")
    rows = frame.select(template_words(F.col("t")), template_words(F.col("t"), keep_values=True)).collect()
    assert rows[0][0] == ["then", "\ue001", "drove", "\ue000", "\ue002", "paid", "\ue000", "\ue002", "well", "known", "3a4", "été", "x"]
    assert [w.strip("\ue000\ue001\ue002") for w in rows[0][1]][1:5] == ["bob", "drove", "3\ue0035", "km"]
    assert rows[1][0] == [] and rows[2][0] is None


def test_leaks_are_found_with_other_values_but_not_with_mixed_ones(spark):
    changed = ITEM.replace("12", "40").replace("Bob", "Tom").replace("3", "7")
    mixed = "On Monday Carl saw Dora, and then Carl met Dora again, while Carl told Dora all about it."
    texts = [
        (1, FILL + ITEM + " " + FILL), (2, FILL + changed), (3, FILL * 3), (4, ITEM[:50]), (5, None), (6, ""),
        (7, FILL + ITEM.replace(" ", "### ")), (1, FILL + ITEM + " " + FILL), (None, ITEM), (8, FILL + mixed),
        (9, FILL + mixed.replace("told Dora", "told Emma")), (10, (FILL + "\n") * 3000 + ITEM),
    ]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, item long, text_key string")
    items = spark.createDataFrame([(70, ITEM), (71, mixed), (72, "too short"), (None, FILL), (73, None), (70, ITEM)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r["items"]) for r in contaminated_documents(docs, items).collect())
    assert got == [(0, [70]), (1, [70]), (1, [70]), (2, [70]), (7, [70]), (8, [71]), (10, [70])]
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 9]
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_one_odd_value_costs_only_its_own_windows(spark):
    # invented passages
    long = "In the old town Anna kept a small shop " + FILL * 3 + "until one day Anna sold it to her cousin and went away"
    sums = "how many pieces of fruit are left if 3 apples and 3 pears are in the bowl and nobody eats any"
    items = spark.createDataFrame([(1, long), (2, sums)], "item_id long, text string")
    texts = [long.replace("day Anna", "day Clara"), sums.replace("3 apples", "4 apples").replace("3 pears", "5 pears")]
    docs = spark.createDataFrame([(k, FILL + ". " + t) for k, t in enumerate(texts, 1)], "doc_id long, text string")
    got = {r.doc_id: (r["items"], r.coverage) for r in contaminated_documents(docs, items).collect()}
    windows = len(long.split()) - 4
    assert got == {1: ([1], (windows - 5) / windows), 2: ([2], 1.0)}


def test_names_at_the_start_of_sentences_may_change(spark):
    # invented question
    item = "Tom has 5 apples. Tom gives 2 to Bob. How many apples does Tom have left?"
    changed = item.replace("Tom", "Anna").replace("Bob", "Carl").replace("5", "9").replace("2", "4")
    texts = [changed, FILL + changed, "Learn How to count. " + item, item.lower().replace("bob", "Bob").replace("does tom", "does Tom"),
             "Tom has 5 apples. Anna gives 2 to Bob. How many apples does Carl have left?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "What is the capital of France?")], "item_id long, text string")
    got = {r.doc_id: (r["items"], r.coverage) for r in contaminated_documents(docs, items).collect()}
    assert got == {k: ([1], 1.0) for k in range(4)}
    clean = spark.createDataFrame([(1, "Paris is the capital of Germany, says nobody but Paris.")], "doc_id long, text string")
    assert contaminated_documents(clean, items).count() == 0


def test_lists_of_numbers_must_have_the_same_numbers(spark):
    # invented table and question
    item = "2 4 8 16 32 64"
    asked = "What is the mean of the five numbers 3, 5, 7, 9 and 11 in this list?"
    texts = ["Rain in mm: 12 40 33 21 18 25 44 71 60 52 38 20", FILL + item, asked.replace("3, 5, 7, 9", "4, 6, 1, 8"), "2 4 8 16 32 65"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, asked)], "item_id long, text string")
    assert {r.doc_id: r["items"] for r in contaminated_documents(docs, items).collect()} == {1: [1], 2: [2]}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The four base kinds by their definition."""
    ascii_digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(ascii_digits(m)) <= 19 and luhn(ascii_digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(ascii_digits(m)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, good) in kinds.items() for m in re.finditer(p, text) if good(m[0])]


def test_personal_data_matches_its_definition(spark):
    # all addresses and numbers here are made up for the test
    parts = ["a.b@mail.example.com", "x@y", "a@b.co_c@d.org", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "010.000.0.1",
             "4242424242424242", "4242 4242-4242 4242", "4242424242424243", "+1 (555) 010-9999", "+12", "+1....", "é", "\U0001f600",
             " ", " ", "\n", "word", "-", "7", "12 34", ".", "4242424242424242 1"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += ["a" * 2000, "1" * 2000, "1 " * 1000, "x@y.z " * 5000, "+1" * 5000, None]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string").repartition(8)
    for row in find_personal_data(docs).collect():
        expected = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[row.doc_id][:300]
        assert [s for s in row.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")] == expected
        assert row.n_email == sum(s.startswith("email") for s in expected)
    assert find_personal_data(docs.limit(0)).count() == 0
    long = spark.createDataFrame([(1, x * 200_000) for x in ("a", "1", "1 ", ". ", "+1", "a.")], "doc_id long, text string")
    assert {r.spans for r in find_personal_data(long).collect()} == {""}


def test_further_kinds_need_a_checksum_or_context(spark):
    # all numbers and keys here are made up for the test
    key = "a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6"
    texts = {
        f"iban GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32": ["iban:5:32"],
        f'token = "{key}"': ["secret:9:41"], f"{key} alone": [],
        "call 555-010-1234 now": ["local_phone:4:17"], "part 555-010-1234": [],
    }
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [s for s in r.spans.split(",") if s] for r in find_personal_data(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def masked_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]


def test_account_numbers_end_where_their_country_says(spark):
    # well-known sample account numbers
    number, other = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    rests = [" Please pay", " BIC ABCDEFGH", " 1200 EUR", " A", f" {other} NOW", ", thanks"]
    assert masked_texts(spark, [f"to {number}{rest}" for rest in rests]) == [
        f"to <iban>{rest.replace(other, '<iban>')}" for rest in rests]


def test_context_counts_on_both_sides_and_for_whole_lists(spark):
    # made-up numbers
    one, two = "555-010-1234", "555-010-9876"
    texts = [f"call {one} or {two}", "call " + ", ".join([one, two] * 20), f"{one} is my phone", f"Tel. {one}", f"call  {one}",
             f"call {one} {two}", "x" * 1010 + f" call {one}", "é" * 2040 + f" {one} phone", f"part {one}, " + "and so on " * 5 + f"call {two}"]
    left = [re.findall("[0-9]{4}", t) for t in masked_texts(spark, texts)]
    assert left == [[]] * 8 + [["1234"]]


def test_long_secrets_are_masked_whole(spark):
    # made-up key
    assert masked_texts(spark, ["secret = " + "a1b2c3d4" * 32 + ";"]) == ["secret = <secret>;"]


def test_masking_keeps_all_else(spark):
    # made-up address and numbers
    rows = [(1, "é write a@b.org or +1 555 010 9999.", "p"), (2, "clean", None), (3, None, "q"), (4, "", "r"), (1, "x@y.zz", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.collect()] == [
        (1, "é write <email> or <phone>.", "p"), (2, "clean", None), (3, None, "q"), (4, "", "r"), (1, "<email>", "s")]


def test_running_sums(spark):
    frame = spark.range(40).select("id", F.transform(F.sequence(F.lit(0), "id"), lambda x: x * x + 1).alias("a"))
    for row in frame.select("a", running_sums(F.col("a")).alias("s")).collect():
        assert row.s == [sum(row.a[:k]) for k in range(len(row.a))]
