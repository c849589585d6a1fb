"""Replaces personal numbers, addresses and dates by keyed pseudonyms of the same format.

A Feistel network permutes each value within its format: digits stay digits, a
valid date stays a valid date, a card number keeps passing (or failing) its
check digit, and an IBAN gets new ones that fit. The same value always gets the same pseudonym, so mentions stay
linked across documents, and the key holder can reverse it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What each kind of personal value looks like, most specific first.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}(?!00|01|99)\d{2}(?:[A-Z0-9]{11,30}"
    r"|\x20[A-Z0-9]{4}(?:\x20(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?:\x20[A-Z0-9]{0,2}\d)?)(?![\p{L}\p{N}])",
    "date": r"(?<![\p{L}\p{N}./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\p{L}\p{N}/-])",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "account": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?![\p{L}\p{N}])"
    r"|(?<![\p{L}\p{N}+.-])(?:\(\d{3}\)\x20?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}-])"
    r"|(?<![\p{L}\p{N}+.-])(?:\(0\d{1,4}\)\x20?|0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,4}(?![\p{L}\p{N}-])",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
}

#: Ranges of characters that may stand for one another: first character and size.
ALPHABETS = [("0", 10), ("a", 26), ("A", 26), ("à", 23), ("ø", 8), ("À", 23), ("Ø", 7)]

#: The same for letters beyond Latin-1: Latin, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, kana, Han and Hangul.
ALPHABETS += [
    ("\u0100", 336), ("\u03ac", 35), ("\u0391", 17), ("\u03a3", 9), ("\u0430", 48), ("\u0400", 48), ("\u05d0", 27),
    ("\u0620", 43), ("\u0904", 54), ("\u0e01", 48), ("\u3041", 86), ("\u30a1", 90), ("\u4e00", 20_902), ("\uac00", 11_172),
]

#: Whole Gregorian cycle from 1800 to 2199, as two symbols of a date.
FIRST_DAY, DAY_SYMBOLS = "1800-01-01", (27, 5411)

#: The same for days after the 12th of a month, the only ones whose month can be seen to stand first.
LATE_DAY_SYMBOLS = (9, 9833)

MONTH_FIRST = r"^\d\d[/.](?:1[3-9]|[23]\d)[/.]"

ROUNDS = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def symbol(base: Column | int, size: Column | int, value: Column | int) -> Column:
    """A value below `size` that is written as `base + value`; of size one if it is fixed."""
    fields = {"base": base, "size": size, "value": value}
    return F.struct(*[(x if isinstance(x, Column) else F.lit(x)).cast("int").alias(k) for k, x in fields.items()])


def character_symbols(value: Column, fixed: Column) -> Column:
    """A symbol per character; those before or after which `fixed` (index) says so stay."""

    def one(character: Column, index: Column) -> Column:
        code = F.ascii(character)
        rest = symbol(code, 1, 0)
        for first, size in reversed(ALPHABETS):
            within = code.between(ord(first), ord(first) + size - 1)
            rest = F.when(within, symbol(ord(first), size, code - ord(first))).otherwise(rest)
        return F.when((index >= fixed["from"]) & (index < fixed["to"]), rest).otherwise(symbol(code, 1, 0))

    return F.transform(F.split(value, ""), one)


def octet_symbols(value: Column) -> Column:
    """A symbol per number of an IP address; each keeps its count of digits."""

    def one(part: Column) -> Column:
        low = F.when(F.length(part) == 3, 100).when(F.length(part) == 2, 10).otherwise(0)
        high = F.when(F.length(part) == 3, 256).when(F.length(part) == 2, 100).otherwise(10)
        return symbol(low, high - low, part.cast("int") - low)

    return F.transform(F.split(value, r"\."), one)


def late_days_before(month: Column) -> Column:
    """Days after the 12th in the months from FIRST_DAY up to `month` (a number of months)."""
    first = F.lit(FIRST_DAY).cast("date")
    return F.datediff(F.add_months(first, month), first) - 12 * month


def day_of(value: Column) -> Column:
    """Days since FIRST_DAY, or late days if the month stands first; null if the text is no date of the covered years."""
    slashed, first = F.translate(value, ".", "/"), F.lit(FIRST_DAY).cast("date")
    date = F.coalesce(
        F.try_to_timestamp(slashed, F.lit("yyyy-MM-dd")),
        F.try_to_timestamp(slashed, F.lit("dd/MM/yyyy")),
        F.try_to_timestamp(slashed, F.lit("MM/dd/yyyy")),
    ).cast("date")
    day = F.datediff(date, first)
    month = (F.year(date) - F.year(first)) * 12 + F.month(date)
    late = F.when(value.rlike(MONTH_FIRST), day - 12 * month).otherwise(day)
    return F.when(day.between(0, DAY_SYMBOLS[0] * DAY_SYMBOLS[1] - 1), late)


def late_date(day: Column) -> Column:
    """The date of a number of late days."""
    near = F.floor(day * 4800 / (LATE_DAY_SYMBOLS[0] * LATE_DAY_SYMBOLS[1])).cast("int")
    months = F.array(near + 1, near, near - 1)
    month = F.get(F.filter(months, lambda month: late_days_before(month) <= day), F.lit(0))
    first = F.lit(FIRST_DAY).cast("date")
    return bound(month, lambda month: F.date_add(F.add_months(first, month), (day - late_days_before(month) + 12).cast("int")))


def date_symbols(day: Column, sizes: tuple[int, int] = DAY_SYMBOLS) -> Column:
    return F.array(symbol(0, sizes[0], F.floor(day / sizes[1])), symbol(0, sizes[1], day % sizes[1]))


def written(code: Column) -> Column:
    """The character of a code point."""
    wide = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(code < 256, F.char(code)).otherwise(wide)


def iban_rest(plain: Column) -> Column:
    """What an IBAN without spaces leaves when divided by 97; one if its check digits fit."""

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def permute(symbols: Column, key: str, salt: Column, reverse: bool = False) -> Column:
    """Values after the Feistel rounds; even and odd places are its two halves."""
    sign = -1 if reverse else 1

    def turn(values: Column, step: Column) -> Column:
        others = F.filter(values, lambda value, index: index % 2 != step % 2)
        digest = F.sha2(F.concat_ws("|", F.lit(key), salt, step, F.array_join(others.cast("array<string>"), ",")), 512)

        def one(value: Column, index: Column) -> Column:
            start = (F.floor(index / 2) % 18 * 7 + 1).cast("int")
            shift = F.conv(digest.substr(start, F.lit(7)), 16, 10).cast("long")
            moved = F.pmod(value + sign * shift, F.get(symbols["size"], index).cast("long")).cast("int")
            return F.when(index % 2 == step % 2, moved).otherwise(value)

        return F.transform(values, one)

    steps = F.array(*[F.lit(step) for step in (reversed(range(ROUNDS)) if reverse else range(ROUNDS))])
    return F.aggregate(steps, symbols["value"], turn)


def luhn_total(number: Column) -> Column:
    """Sum whose last digit is zero for a valid card number."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def weigh(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, x: total + x)


def put_digits(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in order; what stands between them stays."""
    between = F.split(value, r"\d", -1)
    filled = F.zip_with(between, F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit(""))))
    return F.array_join(filled, "")


def pseudonym(found: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of a found value (kind, value, plain, day)."""
    kind, value, plain = found["kind"], found["value"], found["plain"]
    # A mail address keeps its domain, a phone number its country code or first digit, an account its check digit.
    stop = F.when(kind == "email", F.instr(value, "@") - 1).when(kind == "account", F.length(plain) - 1)
    start = F.when(kind == "phone", F.greatest(F.length(F.regexp_extract(value, r"^\+(\d+)", 1)), F.lit(1))).when(kind == "iban", 4)
    month_first = (kind == "date") & value.rlike(MONTH_FIRST)
    fixed = F.struct(
        F.coalesce(start, F.lit(0)).alias("from"), F.coalesce(stop, F.length(plain)).cast("int").alias("to")
    )
    symbols = (
        F.when(kind == "ip", octet_symbols(value))
        .when(month_first, date_symbols(found["day"], LATE_DAY_SYMBOLS))
        .when(kind == "date", date_symbols(found["day"]))
        .otherwise(character_symbols(plain, fixed))
    )

    def write(numbers: Column) -> Column:
        text = F.array_join(F.transform(numbers, written), "")
        body = text.substr(F.lit(1), F.length(text) - 1)
        check = F.pmod(luhn_total(value) - luhn_total(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
        country, account = text.substr(1, 2), text.substr(F.lit(5), F.length(text))
        fitting = F.lpad((98 - iban_rest(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
        iban = F.concat(country, fitting, account)
        late = bound(F.get(numbers, F.lit(0)) * LATE_DAY_SYMBOLS[1] + F.get(numbers, F.lit(1)), late_date)
        day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(numbers, F.lit(0)) * DAY_SYMBOLS[1] + F.get(numbers, F.lit(1)))
        return (
            F.when(kind == "ip", F.array_join(numbers.cast("array<string>"), "."))
            .when(month_first, F.replace(F.date_format(late, "MM/dd/yyyy"), F.lit("/"), value.substr(3, 1)))
            .when((kind == "date") & value.contains("/"), F.date_format(day, "dd/MM/yyyy"))
            .when((kind == "date") & value.contains("."), F.date_format(day, "dd.MM.yyyy"))
            .when(kind == "date", F.date_format(day, "yyyy-MM-dd"))
            .when(kind == "email", text)
            .when(kind == "iban", F.when(value.contains(" "), F.regexp_replace(iban, "(.{4})(?!$)", "$1 ")).otherwise(iban))
            .when(kind == "account", put_digits(value, F.concat(body, check)))
            .otherwise(put_digits(value, text))
        )

    def numbers(symbols: Column) -> Column:
        return F.zip_with(permute(symbols, key, kind, reverse), symbols["base"], lambda new, base: new + base)

    return bound(symbols, lambda symbols: bound(numbers(symbols), write))


def classify(value: Column) -> Column:
    """Kind of a matched value, and its day if it is a date; a kind of null is left alone."""
    kind = reduce(
        lambda rest, name: F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(rest),
        reversed(PATTERNS),
        F.lit(None).cast("string"),
    )
    octets = F.forall(F.split(value, r"\."), lambda part: part.cast("int").between(0, 255) & ~part.rlike("^0."))
    day = F.when(kind == "date", day_of(value))
    compact = F.replace(value, F.lit(" "), F.lit(""))
    wrong = ((kind == "date") & day.isNull()) | ((kind == "ip") & ~octets) | ((kind == "iban") & (iban_rest(compact) != 1))
    kind = F.when(wrong, None).otherwise(kind)
    # Numbers are permuted without their spaces and signs, so that every way to write one gives the same digits.
    plain = F.when(kind.isin("account", "phone", "ssn"), F.regexp_replace(value, r"\D", "")).when(kind == "iban", compact).otherwise(value)
    return F.struct(kind.alias("kind"), value.alias("value"), plain.alias("plain"), day.alias("day"))


def count_kind(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", reverse: bool = False) -> DataFrame:
    """`docs` with personal values in `text` replaced, and `pii_counts` (kind to number).

    All other columns stay, save an earlier `pii_counts`. A null text stays null
    with no counts. Dates that do not exist, addresses out of range and IBANs whose
    check digits do not fit are left as they are. With `reverse` the key turns pseudonyms back.
    """
    email, iban, *numbers = PATTERNS.values()
    pattern = f"{email}|{iban}|(?=[+(0-9])(?:{'|'.join(numbers)})"
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in (text.lower(), "pii_counts")]
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), classify)
    split = docs.select(*others, F.col(text), found.alias("__found"))
    new = F.transform(
        "__found", lambda x: F.when(x["kind"].isNull(), x["value"]).otherwise(pseudonym(x, key, reverse))
    )
    # A text is what lies between the values, with the new values put back in their places.
    joined = F.zip_with(
        F.split(text, pattern, -1), new, lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))
    )
    counts = F.map_from_entries(F.array(*[F.struct(F.lit(name), count_kind("__found", name)) for name in PATTERNS]))
    replaced = F.when(F.size("__found") > 0, F.array_join(joined, "")).otherwise(F.col(text))
    result = split.select(*others, replaced.alias(text), F.when(F.col(text).isNotNull(), counts).alias("pii_counts"))
    return result.select(*[f"`{name}`" for name in docs.columns if name.lower() != "pii_counts"], "pii_counts")


def run_pseudonymised_documents(spark: SparkSession, folder: str, key: str = "stayledger") -> DataFrame:
    """Every document with its personal values replaced under `key`."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key)
