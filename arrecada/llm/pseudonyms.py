"""Keyed pseudonyms for personal data, in the format of the original.

Payment card numbers, phone numbers, social security numbers, network
addresses and calendar dates are first validated and then permuted within
their own format by a Feistel network with a secret key.  A card number turns
into another valid card number, a date into another date.  The permutation is
one to one, so equal values stay equal across all documents and different
values stay different, and whoever holds the key can undo it.  The name in an
e-mail address has no fixed format; it gets a keyed digest.

Everything is built from Spark's own functions and runs without Python on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An even number of rounds gives back the two halves in their places.
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_THREE_THREE_FOUR = "[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
#: Patterns that find candidates, by kind; some are validated further below.
PATTERNS: dict[str, str] = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": "|".join((
        # An area code in brackets, with or without a country code.
        r"(?<![\p{L}\p{N}+])(?:\+[0-9]{1,3}[ .-]?)?\((?:[0-9]{2,4}\)[ .-]?[0-9]{3,5}[ .-]?[0-9]{4}"
        r"|[0-9]{5}\)[ .-]?[0-9]{3}[ .-]?[0-9]{3})(?![0-9])",
        # Three, three and four digits, as in North America.
        rf"(?<![\p{{L}}\p{{N}}+])(?:\+1[ .-]?)?{_THREE_THREE_FOUR}(?![0-9])",
        # Any country code; with it a number has at most 15 digits.
        r"(?<![\p{L}\p{N}+])\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?"
        r"[0-9](?:(?:[ -]?[0-9]){4,10}|(?:\.?[0-9]){4,10})[0-9](?![0-9])",
        # A leading zero, then pairs or an area code and two groups; not the end of a time or a decimal number.
        r"(?<![\p{L}\p{N}+]|[0-9][:.,/-])0(?:[0-9](?<gap>[ .-])[0-9]{2}(?:\k<gap>[0-9]{2}){3}"
        rf"|[0-9]{{2,4}}[ -](?!{_THREE_THREE_FOUR})[0-9]{{3,4}}[ -]?[0-9]{{3,4}}"
        r"|[0-9][ -][0-9]{4}[ -]?[0-9]{4})(?![0-9])")),
    "date": r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?:19|20)[0-9]{2})(?![0-9/-])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "address": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "card": r"(?<![\p{L}\p{N}])[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[ -][0-9]{6}[ -][0-9]{4,5})"
            r"(?![\p{L}\p{N}])",
}
ANY = "|".join(PATTERNS.values())

#: Dates from this day on are permuted among so many days (up to 12 November 2099).
FIRST_DAY, DAY_FACTORS = "1900-01-01", (250, 292)
#: Three days in five come after the twelfth, and most nine-digit numbers are social
#: security numbers, so this many repetitions always reach one.
REPEATS = 60


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(*parts: Column) -> Column:
    """60 bits of a SHA-256 digest of the parts, as a number."""
    digest = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 up to ``left * right``.

    Each round adds a keyed hash of one half to the other half, modulo that
    half's size, and swaps them.
    """
    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).alias("b"),
                     left.alias("of_a"), right.alias("of_b"))

    def turn(s: Column, i: Column) -> Column:
        mixed = (s["a"] + _hash(F.lit(key), F.lit(kind), i, s["of_a"], s["b"])) % s["of_a"]
        return F.struct(s["b"].alias("a"), mixed.alias("b"), s["of_b"].alias("of_a"),
                        s["of_a"].alias("of_b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: s["a"] * s["of_b"] + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (at most 18)."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.rpad(F.lit("1"), (k + 1).cast("int"), "0").cast("long")
    return F.lpad(permute(digits.cast("long"), power(n - half), power(half), key, kind).cast("string"),
                  n, "0")


def _ssn(digits: Column, key: str) -> Column:
    """Another possible number: the permutation is repeated until it gives one."""
    possible = lambda d: d.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$")
    move = lambda d: _permute_digits(d, key, "ssn")
    return F.aggregate(F.sequence(F.lit(1), F.lit(REPEATS)), move(digits),
                       lambda d, _: F.when(possible(d), d).otherwise(move(d)))


def _into(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    def at(i: Column) -> Column:
        char = F.substring(template, i, F.lit(1))
        nth = F.length(_digits(F.substring(template, F.lit(1), i)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), at), "")


def _within(template: Column, change: Callable[[Column], Column]) -> Column:
    """``template`` with its digits replaced by what ``change`` makes of them."""
    return _once(change(_digits(template)), lambda digits: _into(template, digits))


def luhn_sum(digits: Column, doubled_from: int) -> Column:
    """Sum of digits where every second one from the right counts double, less 9 when above 9.

    ``doubled_from`` is 2 to double the second from the right, as when
    validating, and 1 when the check digit is still missing.
    """
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = digit * 2
        doubled = twice - F.when(twice > 9, 9).otherwise(0)
        return total + F.when(i % 2 == doubled_from % 2, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """The leading digit stays, the check digit is made anew; other numbers are left alone."""
    def change(digits: Column) -> Column:
        inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
        return _once(F.concat(F.substring(digits, 1, 1), _permute_digits(inner, key, "card")),
                     lambda body: F.concat(body, ((10 - luhn_sum(body, 1) % 10) % 10).cast("string")))

    valid = F.length(_digits(value)).between(13, 19) & (luhn_sum(_digits(value), 2) % 10 == 0)
    return F.when(valid, _within(value, change)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day in the same notation; impossible dates are left alone.

    Slashed dates are read day first, or month first when only that is
    possible.  Those turn into dates that also can only be read month first:
    the permutation is repeated until it gives one, so it stays one to one.
    """
    first = F.lit(FIRST_DAY).cast("date")
    left, right = (F.lit(n).cast("long") for n in DAY_FACTORS)
    part = lambda i: F.split_part(value, F.lit("/"), F.lit(i))
    day = lambda number: F.date_add(first, number.cast("int"))
    move = lambda number: permute(number, left, right, key, "date")
    late = lambda number: F.dayofmonth(day(number)) > 12

    def moved(as_iso: Column, change: Callable[[Column], Column], notation: str) -> Column:
        number = F.datediff(as_iso.try_cast("date"), first).cast("long")
        return _once(number, lambda n: F.when(n.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1),
                                              F.date_format(day(change(n)), notation)))

    def move_late(number: Column) -> Column:
        return F.when(late(number), F.aggregate(F.sequence(F.lit(1), F.lit(REPEATS)), move(number),
                                                lambda n, _: F.when(late(n), n).otherwise(move(n))))

    return F.coalesce(
        F.when(value.rlike("^[0-9]{4}-"), moved(value, move, "yyyy-MM-dd"))
        .otherwise(F.coalesce(moved(F.concat_ws("-", part(3), part(2), part(1)), move, "dd/MM/yyyy"),
                              moved(F.concat_ws("-", part(3), part(1), part(2)), move_late, "MM/dd/yyyy"))),
        value)


def _address(value: Column, key: str) -> Column:
    octet = lambda source, i: F.element_at(F.split(source, r"\."), i).cast("long")
    number = ((octet(value, 1) * 256 + octet(value, 2)) * 256 + octet(value, 3)) * 256 + octet(value, 4)
    half = F.lit(65536).cast("long")
    moved = permute(number, half, half, key, "address")
    return _once(moved, lambda m: F.concat_ws(
        ".", *[F.shiftright(m, shift).bitwiseAND(F.lit(255)) for shift in (24, 16, 8, 0)]))


def _phone(value: Column, key: str) -> Column:
    """The country code or the zero before an area code stays; the digits after it are permuted."""
    kept = F.regexp_extract(value, rf"^(?:\+[0-9]{{1,3}}(?=[ .(-])|(?!{_THREE_THREE_FOUR}$)0)", 0)
    rest = F.substring(value, F.length(kept) + 1, F.length(value))
    return F.concat(kept, _within(rest, lambda digits: _permute_digits(digits, key, "phone")))


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value), F.lit(key)), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 20), F.lit("@example.org"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value itself when it is not valid."""
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(whole("phone"), _phone(value, key))
            .when(whole("date"), _date(value, key))
            .when(whole("ssn"), _within(value, lambda digits: _ssn(digits, key)))
            .when(whole("address"), _address(value, key))
            .otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; null stays null.

    The text is cut at the matches and put together again with the pseudonyms
    in their places, so everything else stays as it is.
    """
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
                         lambda value: pseudonym(value, key))
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, values, lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced; all columns stay.

    Null and empty texts stay as they are.  Each row is treated on its own, so
    repeated rows stay equal, very long texts are read whole, and an empty
    table stays empty.
    """
    return docs.withColumn(text_column, pseudonymised(F.col(f"`{text_column}`"), key))
