"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are found by pattern, validated, and permuted with a key
inside their own format by a Feistel network: a card number becomes another
number with a right check digit in the same grouping, an address another
valid address, a date another date.  The permutation has an inverse and
depends on the value alone, so equal values stay linked across documents and
different values stay apart.  E-mail addresses and secrets, which have no
finite format to permute, become keyed hashes of the same shape.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

#: The host is one run of characters, so that one of very many parts costs no stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-][\p{L}\p{N}.-]*\.\p{L}{2,}"
KEY_NAME = r"(?i:(?<![a-z])(?:token|secret|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?)"
PASSWORD_NAME = r"(?i:(?<![a-z])(?:password|passwd)[\"']?\s*[=:]\s*[\"']?)"
NAMED_SECRET = (rf"{KEY_NAME}(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{{12,}}"
                rf"|{PASSWORD_NAME}[^\s\"'<>]{{3,}}[^\s\"'<>.,;)\]}}]")
BARE_SECRET = r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|[0-9a-fA-F]{32,})(?![0-9A-Za-z])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
ISO_DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
SLASH_DATE = r"(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<!\w)(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
#: A plus sign and 8 to 15 digits in any grouping, up to a date, address or card that follows; national numbers have 3, 3 and 4.
PHONE = (r"(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3} ?\(\d{3}\) ?\d{3}-\d{4})(?!\w)"
         rf"|\+\d(?:(?! (?:{ISO_DATE}|{SLASH_DATE}|{ADDRESS}|\d{{4}}(?:[ -]?\d{{4}}){{3}}))[ .()/-]{{0,3}}\d){{7,14}}(?!\w)"
         r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])|(?<![\w.])\d{3}\.\d{3}\.\d{4}(?!\w|\.\d)")
#: Country codes have one digit, or two from the list, or three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
ANY = "|".join([EMAIL, NAMED_SECRET, BARE_SECRET, ADDRESS, ISO_DATE, SLASH_DATE, SOCIAL, PHONE, CARD])

FIRST_DAY = "1900-01-01"
DAYS = (142, 517)  # 1900-01-01 to 2100-12-31 has 142 * 517 days
LATE_DAYS = (10, 4447)  # of which 10 * 4447 are the 13th of a month or later
MONTHS = 2412


def _number(text: Column) -> Column:
    return text.cast("long")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs (left < left_size, right < right_size), as a struct (a, b)."""
    left_size, right_size = (F.lit(s).cast("long") if isinstance(s, int) else s.cast("long") for s in (left_size, right_size))

    def turn(pair: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_digest(key, F.lit(kind), i, pair["b"]), 1, 14), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + noise, F.when(i % 2 == 1, left_size).otherwise(right_size)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another text of as many digits (up to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(_number(F.substr(digits, F.lit(1), half)), _number(F.substr(digits, half + 1, rest)), power(half), power(rest), key, kind)
    return _once(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _filled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits`` in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    step = lambda done, c: F.when(c.between("0", "9"), F.struct(F.concat(done["text"], F.substr(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next")))
    return F.aggregate(F.split(layout, ""), start, step, lambda done: done["text"])


def check_sum(digits: Column) -> Column:
    """Sum of the digits, every second from the last doubled and cast down to one digit."""
    from_last = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(from_last, F.lit(0), lambda total, x: total + F.floor(x / 10).cast("int") + x % 10)


def _card(text: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        new = _once(permuted_digits(payload, key, "card"), lambda p: F.concat(p, F.pmod(-check_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(check_sum(digits) % 10 == 0, _filled(text, new)).otherwise(text)

    return _once(_digits(text), replaced)


def _phone(text: Column, key: str) -> Column:
    country = F.regexp_extract(text, COUNTRY, 0)
    rest = F.substr(text, F.length(country) + 1)
    return F.concat(country, _filled(rest, permuted_digits(_digits(rest), key, "phone")))


def _address(text: Column, key: str) -> Column:
    def replaced(p: Column) -> Column:
        new = feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], 1 << 16, 1 << 16, key, "address")
        parts = _once(new, lambda n: F.concat_ws(".", *[x.cast("string") for x in (
            F.shiftright(n["a"], 8), n["a"] % 256, F.shiftright(n["b"], 8), n["b"] % 256)]))
        return F.when(F.array_max(p) < 256, parts).otherwise(text)

    return _once(F.transform(F.split(text, r"\."), lambda x: x.cast("long")), replaced)


def _date(text: Column, pattern: str, key: str) -> Column:
    def replaced(day: Column) -> Column:
        new = feistel(F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), *DAYS, key, "date")
        other = _once(new, lambda n: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (n["a"] * DAYS[1] + n["b"]).cast("int")), pattern))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), other).otherwise(text)

    iso = text if pattern == "yyyy-MM-dd" else F.regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    return _once(F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")), replaced)


def _month_first(text: Column, key: str) -> Column:
    """Dates as MM/dd/yyyy from the 13th of a month on.  Earlier days read as day first; keeping to
    the later ones, no date gets a pseudonym that another one has."""
    first = F.lit(FIRST_DAY).cast("date")
    date = F.regexp_replace(text, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast("date")
    late_before = lambda month: F.datediff(F.add_months(first, month), first) - month * 12

    def shown(late: Column) -> Column:
        guess = F.floor(late * MONTHS / (LATE_DAYS[0] * LATE_DAYS[1])).cast("int")
        month = F.filter(F.array(guess + 1, guess, guess - 1), lambda m: late_before(m) <= late)[0]
        return F.date_format(F.date_add(first, (late + (month + 1) * 12).cast("int")), "MM/dd/yyyy")

    def replaced(late: Column) -> Column:
        new = feistel(F.floor(late / LATE_DAYS[1]), F.pmod(late, F.lit(LATE_DAYS[1])), *LATE_DAYS, key, "month first")
        other = _once(_once(new, lambda n: n["a"] * LATE_DAYS[1] + n["b"]), shown)
        return F.when(F.year(date).between(1900, 2100) & (F.dayofmonth(date) > 12), other).otherwise(text)

    return _once(F.datediff(date, first) - ((F.year(date) - 1900) * 12 + F.month(date)) * 12, replaced)


def _social(text: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    def replaced(p: Column) -> Column:
        area = p[0] - 1 - (p[0] > 666).cast("long")
        new = _once(feistel(area * 99 + p[1] - 1, p[2] - 1, 898 * 99, 9999, key, "social"),
                    lambda n: F.struct((F.floor(n["a"] / 99) + 1).alias("area"), (n["a"] % 99 + 1).alias("group"), (n["b"] + 1).alias("serial")))
        shown = _once(new, lambda n: F.concat_ws("-", F.lpad((n["area"] + (n["area"] >= 666).cast("long")).cast("string"), 3, "0"),
                                                 F.lpad(n["group"].cast("string"), 2, "0"), F.lpad(n["serial"].cast("string"), 4, "0")))
        sound = p[0].between(1, 899) & (p[0] != 666) & (p[1] > 0) & (p[2] > 0)
        return F.when(sound, shown).otherwise(text)

    return _once(F.transform(F.split(text, "-"), lambda x: x.cast("long")), replaced)


def _email(text: Column, key: str) -> Column:
    name, host = F.substring_index(F.lower(text), "@", 1), F.substring_index(F.lower(text), "@", -1)
    return F.concat(F.lit("u"), F.substring(_digest(key, name, host), 1, 12), F.lit("@h"), F.substring(_digest(key, host), 1, 8), F.lit(".example"))


def _secret(text: Column, key: str) -> Column:
    secret = F.regexp_replace(text, f"^(?:{KEY_NAME}|{PASSWORD_NAME})", "")
    start = F.when(secret.startswith("AKIA"), F.lit("AKIA")).otherwise(F.lit(""))
    length = F.length(secret) - F.length(start)
    new = F.substr(F.repeat(_digest(key, secret), F.ceil(length / 64).cast("int")), F.lit(1), length)
    new = F.concat(start, F.when(secret == F.upper(secret), F.upper(new)).otherwise(new))
    return F.concat(F.substr(text, F.lit(1), F.length(text) - F.length(secret)), new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; what fails its validation stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(whole(EMAIL), _email(value, key)).when(whole(ADDRESS), _address(value, key))
            .when(whole(ISO_DATE), _date(value, "yyyy-MM-dd", key))
            .when(value.rlike(r"^\d{2}/(?:1[3-9]|[23]\d)/\d{4}$"), _month_first(value, key)).when(whole(SLASH_DATE), _date(value, "dd/MM/yyyy", key))
            .when(whole(SOCIAL), _social(value, key)).when(whole(PHONE), _phone(value, key)).when(whole(CARD), _card(value, key))
            .otherwise(_secret(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced, and ``n_replaced``.

    Covered are e-mail and IPv4 addresses, payment cards, phone and social
    security numbers, dates from 1900 to 2100, and passwords, tokens and keys.
    A null text stays null; equal rows stay equal.
    """
    text = F.col(text_column)
    found = F.when(text.rlike("[0-9@]|(?i:passw)"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    names = [c for c in docs.columns if c != "n_replaced"]
    marked = docs.select(*names, F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))).alias("_found"))
    gaps = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("_found", i)["new"], F.lit("")))), "")
    return marked.select(*[F.when(F.size("_found") > 0, rebuilt).otherwise(text).alias(c) if c == text_column else F.col(c) for c in names],
                         F.coalesce(F.size(F.filter("_found", lambda x: x["old"] != x["new"])), F.lit(0)).alias("n_replaced"))


def pseudonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms.  The session's ``basketflow.pseudonym.key``
    is the key; without one, each run draws its own, and pseudonyms of different runs don't match."""
    key = spark.conf.get("basketflow.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
