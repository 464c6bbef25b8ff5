"""Personal data replaced by keyed pseudonyms of the same format.

E-mail addresses, phone numbers, payment cards, IP addresses, dates and
secrets are found by pattern and, where the format allows it, validated: a card
number must pass its check digit. Each value is then permuted with a Feistel
network within its format: letters become letters, a valid card number becomes
another valid one, a date becomes a date. Equal values get equal pseudonyms, so
they stay linked across documents, and whoever has the key can undo it.
Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import quoted, table

ROUNDS = 6

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
SECRET = r"(?<=(?i:token|secret|password|passwd|api[_-]?key) ?[=:] ?[\"']?)(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
#: Digits with single spaces or dashes between them, up to the next value of another kind.
_GAP = f"[ -](?!{EMAIL}|{ADDRESS}|{DATE}|{PHONE})"
CARD = rf"(?<!\d)(?=\d(?:(?:{_GAP})?\d){{12}})\d++(?:{_GAP}\d++)*+"
#: How card numbers are grouped. Only these are looked for among other numbers.
GROUPED = "|".join([
    r"^\d{13,19}$",
    r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?$",
    r"^\d{4}[ -](?:\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{4}[ -]\d{5})$",
    r"^(?:\d{6}[ -]\d{13}|\d{8}[ -]\d{8})$",
])
ANY = "|".join([EMAIL, SECRET, ADDRESS, DATE, PHONE, CARD])

FIRST_DAY = "1900-01-01"
DAYS = 200 * 365  # of the 73,049 until 2099; the other 49 are permuted among themselves


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(values: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of all arrays ``values`` with ``0 <= values[i] < sizes[i]``.

    A Feistel network: each round shifts one half of the array by a keyed hash
    of the other half, modulo each place's size. Places of size 1 stay.
    """

    def network(size: Column, start: Column) -> Column:
        half = F.floor(F.size(size) / 2)

        def turn(state: Column, number: Column) -> Column:
            first = number % 2 == 1
            other = F.when(first, F.slice(state, half + 1, F.size(size))).otherwise(F.slice(state, F.lit(1), half))
            text = F.concat_ws(",", F.lit(key), number.cast("string"), other.cast("array<string>"))

            def shifted(digest: Column) -> Column:
                return F.zip_with(
                    state,
                    F.transform(size, lambda n, k: F.when((k < half) == first, F.pmod(F.xxhash64(digest, k), n)).otherwise(0)),
                    lambda value, drawn: value + drawn,
                )

            return once(F.sha2(text, 256), lambda digest: F.zip_with(shifted(digest), size, lambda v, n: F.pmod(v, n)))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)

    return once(F.struct(values.alias("v"), sizes.alias("n")), lambda both: network(both["n"], both["v"]))


def _characters(text: Column, free: Column, key: str) -> Column:
    """``text`` with letters permuted among letters and digits among digits where ``free`` holds 1."""

    def place(letter: Column, may: Column) -> Column:
        """A character as its class's first code, its place in the class, and the size of the class."""
        code = F.ascii(letter).cast("long")
        kinds = [(48, 57), (65, 90), (97, 122)]
        low, size = F.lit(None), F.lit(None)
        for a, b in kinds:
            low = F.when(code.between(a, b), a).otherwise(low)
            size = F.when(code.between(a, b), b - a + 1).otherwise(size)
        low, size = (F.coalesce(F.when(may == 1, x), y).cast("long") for x, y in ((low, code), (size, F.lit(1))))
        return F.struct(low.alias("low"), (code - low).alias("at"), size.alias("size"))

    def moved(places: Column) -> Column:
        new = permute(places["at"], places["size"], key)
        return F.array_join(F.zip_with(new, places["low"], lambda v, low: F.char(v + low)), "")

    return once(F.zip_with(F.split(text, ""), free, place), moved)


def _characters(text: Column, free: Column, key: str) -> Column:
    """``text`` with letters permuted among letters and digits among digits where ``free`` holds 1."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("long"))

    def base(code: Column, place: Column) -> Column:
        first = F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97)
        return F.when(F.get(free, place) == 1, F.coalesce(first, code)).otherwise(code).cast("long")

    def size(code: Column) -> Column:
        return F.when(code < 58, 10).otherwise(26).cast("long")

    bases = F.transform(codes, base)
    sizes = F.transform(bases, lambda b: F.when(b.isin(48, 65, 97), size(b)).otherwise(1).cast("long"))
    fixed = F.zip_with(sizes, free, lambda n, f: F.when(f == 1, n).otherwise(1).cast("long"))
    moved = permute(F.zip_with(codes, bases, lambda c, b: c - b), fixed, key)
    return F.array_join(F.zip_with(moved, bases, lambda v, b: F.char(v + b)), "")


def _all_free(text: Column) -> Column:
    return F.array_repeat(F.lit(1), F.length(text))


def _but_last(text: Column, fixed: Column) -> Column:
    """Free places for all but the last ``fixed`` characters."""
    return F.concat(F.array_repeat(F.lit(1), (F.length(text) - fixed).cast("int")), F.array_repeat(F.lit(0), fixed.cast("int")))


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of a string of digits; 0 for a valid card number."""
    values = F.reverse(F.split(digits, "")).cast("array<int>")
    doubled = F.transform(values, lambda v, k: F.when(k % 2 == 1, F.floor(v * 2 / 10) + v * 2 % 10).otherwise(v))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, v: a + v) % 10


def _card(text: Column, key: str) -> Column:
    """Another card number that passes the check: the last digit follows from the others."""
    moved = _characters(text, _but_last(text, F.lit(1)), key)
    head = F.substring(moved, F.lit(1), F.length(moved) - 1)
    return F.concat(head, ((10 - check_sum(F.concat(F.regexp_replace(head, "[^0-9]", ""), F.lit("0")))) % 10).cast("string"))


def _is_card(text: Column) -> Column:
    """Whether digits with spaces or dashes are one valid card number."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits).between(13, 19), check_sum(digits) == 0).otherwise(False)


def _parts(value: Column) -> Column:
    """A found value as an array of itself, or, for numbers in a row, of the cards and what stands between them."""

    def joined(parts: Column) -> Column:
        """``parts`` with the longest card that ends them made one part."""
        found = parts
        for size in (3, 5, 7, 9):
            last = F.array_join(F.slice(parts, -size, size), "")
            card = F.when(F.size(parts) >= size, F.when(last.rlike(GROUPED), _is_card(last)))
            found = F.when(card, F.concat(F.slice(parts, F.lit(1), F.size(parts) - size), F.array(last))).otherwise(found)
        return found

    pieces = F.regexp_extract_all(value, F.lit(r"\d+|[ -]"), F.lit(0))
    none = F.array().cast("array<string>")
    split = F.aggregate(pieces, none, lambda parts, piece: once(F.concat(parts, F.array(piece)), joined))
    return F.when(value.rlike(r"^\d[\d -]{12,}$") & value.rlike("[ -]") & ~_is_card(value), split).otherwise(F.array(value))


def _date(text: Column, layout: str, key: str) -> Column:
    """Another date of 1900 to 2099 in the same layout; null for what is no such date."""
    day = F.datediff(F.try_to_timestamp(text, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    late = day >= DAYS
    width = F.when(late, 7).otherwise(365).cast("long")
    rest = day - F.when(late, DAYS).otherwise(0)
    moved = permute(F.array(F.floor(rest / width), rest % width), F.array(F.when(late, 7).otherwise(200).cast("long"), width), key)
    back = F.get(moved, F.lit(0)) * width + F.get(moved, F.lit(1)) + F.when(late, DAYS).otherwise(0)
    found = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), back.cast("int")), layout)
    return F.when(day.between(0, DAYS + 48), found)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself where validation fails."""
    octets = F.split(value, r"\.").cast("array<long>")
    return (
        F.when(F.contains(value, F.lit("@")), _characters(value, _but_last(value, F.length(F.substring_index(value, ".", -1))), key))
        .when(
            value.rlike(r"^\d+(\.\d+){3}$"),
            F.when(F.array_max(octets) > 255, value).otherwise(
                F.array_join(permute(octets, F.array_repeat(F.lit(256).cast("long"), 4), key).cast("array<string>"), ".")
            ),
        )
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(_date(value, "yyyy-MM-dd", key), value))
        .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), F.coalesce(_date(value, "dd/MM/yyyy", key), value))
        .when(value.rlike(r"^(\+|\(|\d{3}-\d{3}-\d{4}$)"), _characters(value, _all_free(value), key))
        .when(value.rlike(r"^[\d -]+$"), F.when(_is_card(value), _card(value, key)).otherwise(value))
        .otherwise(_characters(value, _all_free(value), key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced``, the number of replaced values.

    All other columns stay, but for one named ``n_replaced``. A null text stays
    null and an empty one empty, both with 0 replaced. A pseudonym that happens
    to equal its value does not count.
    """
    text = F.col(text_col)
    maybe = text.rlike("[0-9@]") | text.rlike("(?i:token|secret|passw(?:or)?d|api[_-]?key) ?[=:]")
    values = F.when(maybe, F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), _parts))
    docs = docs.drop("n_replaced")
    # One column holds the row, so that its names cannot clash with those used here.
    named = docs.select(F.struct(*quoted(docs.columns)).alias("_doc"), values.alias("_values"))
    text = F.col("_doc")[text_col]
    named = named.withColumn("_new", F.when(F.size("_values") > 0, F.transform("_values", lambda parts: F.transform(parts, lambda v: pseudonym(v, key)))))
    between = F.split(text, ANY, -1)
    whole = F.transform("_new", lambda parts: F.array_join(parts, ""))
    joined = F.array_join(F.zip_with(between, F.concat(whole, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("_values"), F.flatten("_new"), lambda a, b: a != b), lambda x: x))
    fresh = F.when(F.col("_new").isNotNull(), joined).otherwise(text).alias(text_col)
    columns = [fresh if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns]
    return named.select(*columns, F.when(F.col("_new").isNotNull(), changed).otherwise(0).alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """Every document with personal data replaced. Give a ``key`` of your own and keep it secret."""
    return pseudonymise(table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_replaced")
