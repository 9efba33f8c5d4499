"""Personal data in texts: proposed by patterns, confirmed by checksums and
weighed by the words around them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obitus.llm.expressions import let
from obitus.llm.stages import unused_name

#: Characters on each side of a span that may hold a context word.
CONTEXT = 40
#: Most characters between two spans of a list, which share their context.
LIST_GAP = 10
#: Characters of the blocks in which context is looked up, so that a long text
#: isn't read from its start for each span.
BLOCK = 1024
#: Length of account numbers by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBANS = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
)
#: Score from which a proposed span counts.
ACCEPTED = 0.6


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans.  Its loops give nothing back and it starts only
    where a longer match can't have begun, so that very long runs of one
    character take linear time.  ``needs`` is text without which it can't match.
    """

    name: str
    pattern: str
    needs: str
    score: float
    words: str = ""
    base: bool = False


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, r"mail|contact|write", base=True,
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", 0.7, r"\bip\b|address|host|server", base=True),
    Kind(
        "card",
        r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
        "[0-9]", 0.8, r"card|visa|payment|credit", base=True,
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", 0.7, r"phone|\btel|call|mobile|fax", base=True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBANS})(?![A-Za-z0-9])", "[0-9]", 0.8, r"iban|account|bank"),
    Kind(
        "local_phone",
        r"(?=\x20?\(?[0-9]{3})(?:\G|(?<![0-9]\)?\x20?|[+.-]|\+\x20))\x20?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        "[0-9]", 0.4, r"phone|\btel|call|mobile|fax",
    ),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{32,}+(?![A-Za-z0-9])", "[0-9]", 0.4, r"token|key|secret|password"),
]
#: What one context word adds to a score.
CONTEXT_SCORE = 0.3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod97(found: Column) -> Column:
    """The ISO 7064 check of an account number: country and check digits go
    last, letters count from 10, and the number leaves 1 when divided by 97."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, 5, 1 << 20), F.left(plain, F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "ip": lambda: found.rlike(rf"^{part}(?:\.{part}){{3}}\z"),
        "card": lambda: F.call_function("luhn_check", _digits(found)),
        "phone": lambda: F.length(_digits(found)).between(9, 15),
        "iban": lambda: _mod97(found),
    }.get(kind, lambda: F.lit(True))()


def running_sums(numbers: Column) -> Column:
    """Sum of the elements before each element.

    Works in runs of the square root of the length, so that an array of a
    million elements takes a billion steps less than summing each start anew.
    """
    zero = F.lit(0).cast("long")

    def total(run: Column) -> Column:
        return F.aggregate(run, zero, lambda x, y: x + y)

    def runs(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.sequence(F.lit(0), F.ceil(F.size(numbers) / width).cast("int") - 1)
        return F.transform(starts, lambda k: F.slice(numbers, k * width + 1, width))

    def sums(runs: Column, totals: Column) -> Column:
        return F.transform(runs, lambda run, k: let(
            total(F.slice(totals, F.lit(1), k)),
            lambda before: F.transform(run, lambda _, i: before + total(F.slice(run, F.lit(1), i))),
        ))

    return F.flatten(let(let(numbers, runs), lambda r: let(F.transform(r, total), lambda totals: sums(r, totals))))


def personal_spans(docs: DataFrame, text_col: str = "text", name: str = "personal") -> DataFrame:
    """Add a column ``name``: the spans of personal data in a text, as an array of
    ``kind``, ``start``, ``stop`` (code points, end exclusive), ``score`` and
    ``base``, in the order of ``KINDS``, then by start.

    Spans of the first four kinds are ``base``: they count whenever their
    checksum, range or digit count holds.  The others need a score of
    ``ACCEPTED``, which a context word near the span, or near another one of the
    same list, can supply.  A null or empty text has no spans.  All other columns and rows are kept as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast("array<string>")
    proposed = docs.withColumn(f"{name}_digits", text.rlike("[0-9]"))
    proposed = proposed.withColumns(
        {
            f"{name}_{k.name}": F.when(
                F.contains(text, F.lit("@")) if k.needs == "@" else F.col(f"{name}_digits"),
                F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)),
            )
            for k in KINDS
        }
    )
    spans = []
    for kind in KINDS:
        found = F.col(f"{name}_{kind.name}")
        spans.append(F.when(F.size(F.coalesce(found, none)) > 0, _spans(text, kind, found)).otherwise(_no_spans()))
    return proposed.withColumn(name, F.concat(*spans)).drop(f"{name}_digits", *(f"{name}_{k.name}" for k in KINDS))


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:bigint,stop:bigint,score:double,base:boolean>>")


def _spans(text: Column, kind: Kind, found: Column) -> Column:
    """Confirmed and accepted spans of one kind, with their places."""
    between = F.split(text, kind.pattern, -1)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda rest, x: F.length(rest) + F.length(x))
    parts = F.arrays_zip(
        found.alias("found"),
        F.slice(between, F.lit(1), F.size(found)).alias("before"),
        running_sums(F.transform(steps, lambda n: n.cast("long"))).alias("offset"),
    )

    def place(x: Column) -> Column:
        start = x["offset"] + F.length(x["before"])
        return F.struct(start.alias("start"), (start + F.length(x["found"])).alias("stop"))

    def weigh(placed: Column, near: Column) -> Column:
        return F.transform(placed, lambda s, k: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
            F.least(F.lit(kind.score) + F.when(F.get(near, k) == "y", CONTEXT_SCORE).otherwise(0.0), F.lit(1.0)).alias("score"),
            F.lit(kind.base).alias("base"),
        ))

    confirmed = F.transform(F.filter(parts, lambda x: _confirmed(kind.name, x["found"])), place)
    weighed = let(confirmed, lambda placed: let(_near_words(text, placed, kind.words), lambda near: weigh(placed, near)))
    return F.filter(weighed, lambda s: s["base"] | (s["score"] >= ACCEPTED))


def _near_words(text: Column, placed: Column, words: str) -> Column:
    """For each span ``y`` if a context word is near it or its list, else ``n``."""

    def near(blocks: Column, s: Column) -> Column:
        def block(k: Column) -> Column:
            return F.coalesce(F.get(blocks, k.cast("int")), F.lit(""))

        first, last = F.floor(s["start"] / BLOCK), F.floor(s["stop"] / BLOCK)
        head = (s["start"] - F.greatest(first - 1, F.lit(0)) * BLOCK).cast("int")
        before = F.right(F.left(F.concat(block(first - 1), block(first)), head), F.lit(CONTEXT))
        after = F.substring(F.concat(block(last), block(last + 1)), (s["stop"] % BLOCK + 1).cast("int"), F.lit(CONTEXT))
        return F.lower(F.concat(before, F.lit("\n"), after)).rlike(words)

    def marks(blocks: Column) -> Column:
        return F.array_join(F.transform(placed, lambda s, k: F.concat(
            F.when(s["start"] - F.get(placed, k - 1)["stop"] > LIST_GAP, "|").otherwise(""),
            F.when(near(blocks, s), "y").otherwise("n"),
        )), "")

    lists = F.split(let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), marks), r"\|")
    return F.split(F.array_join(F.transform(lists, lambda x: F.when(F.contains(x, F.lit("y")), F.translate(x, "n", "y")).otherwise(x)), ""), "")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Report the personal data of every text.

    Returns one row per input row: ``id_col``, the counts ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256`` (SHA-256 of those
    spans as ``span_text`` writes them) and ``spans`` (all spans, those of the
    further kinds last).  Null texts count as empty; repeated rows are kept.
    """
    found = personal_spans(docs.select(F.col(id_col), F.col(text_col).alias("text")))
    base = F.filter("personal", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k.name) for k in KINDS if k.base]
    return found.select(id_col, *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("personal")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets, such as ``<email>``.

    Overlapping spans become one, named after the first.  Texts without
    personal data, null ones included, stay as they are, and so do all other
    columns and rows.
    """
    text, name = F.col(text_col), unused_name(docs, "personal")
    spans = F.array_sort(F.transform(name, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        piece = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        parts = F.concat(done["parts"], F.array(piece, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"),
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    masked = F.when(F.size(name) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)
    return personal_spans(docs, text_col, name).withColumn(text_col, masked).drop(name)
