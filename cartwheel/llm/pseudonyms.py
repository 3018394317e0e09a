"""Replace personal numbers and dates in texts by keyed pseudonyms of the same format.

A value is first validated: card numbers by their check digit, IBANs by their
remainder, phone numbers, IPv4 addresses and dates by their ranges. A keyed
Feistel network then permutes the values of that format among themselves. Each
of its rounds adds a keyed hash of one half to the other half, so the mapping
is one-to-one: equal values get equal pseudonyms in every document, different
values stay different, and whoever has the key can undo it with ``restored``.

Separators stay where they are. What a format fixes is kept valid: check
digits are computed anew, dates become real dates between 1800 and 2199 (with
two digits for day and month), and addresses become real addresses.

Some values can be read in two ways. Digits behind a card number, such as a
security code, may look like part of it: the shortest part with a right check
digit is the card. Dates with slashes or dots have the day first, or the month
if that gives no date. A pseudonym is permuted on until it reads the same way as
its value, so that it can be undone.

Phone numbers start with + and the country code, or are national ones in groups:
with the area in brackets, with a leading 0, or as three, three and four digits.

Everything is built from column expressions. Null texts stay null. A candidate
that fails its check is left alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.rows import whole

ROUNDS = 8
#: Days from 1800-01-01 to 2199-12-31: the Gregorian calendar repeats after 400 years.
FIRST_DAY, DAYS = "1800-01-01", 146_097

#: The formats, with the pattern that finds candidates of each.
#: A card number doesn't end within a date or a phone number.
CARD = r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-]|[./]\d| \d{3}[ .-]\d{4}(?!\d))"
IBAN = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
PHONE = r"(?<![\d.])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)"
NATIONAL = (r"(?<![\d./+-])(?!\d(?:[ -]?\d){12})(?:\(\d{2,5}\)[ .-]?\d{2,8}(?:[ .-]\d{2,4}){0,3}|0\d(?:[ .]\d{2}){4}"
            r"|0\d{1,4}[ /-]\d{3,8}(?:[ -]\d{2,4}){0,2})(?![\d-]|[./]\d)"
            r"|(?<![\d./+-])(?:1[ .-])?(?:\d{3}[ .-]){2}\d{4}(?![\d-]|[./]\d)")
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\d/-]|\.\d)"
CANDIDATE = "|".join(f"(?:{p})" for p in (IBAN, PHONE, SSN, IPV4, DATE, NATIONAL, CARD))


def _permuted(value: Column, left: Column, right: Column, tweak: Column, secret: str,
              inverse: bool = False) -> Column:
    """A keyed permutation of the numbers 0 ... left*right-1.

    ``value`` is split into a part below ``left`` and one below ``right``.
    Rounds change the parts in turn.
    """
    parts = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))

    def step(state: Column, i: Column) -> Column:
        def hashed(x: Column) -> Column:
            keyed = F.sha2(F.concat_ws("|", F.lit(secret), tweak, i.cast("string"), x.cast("string")), 256)
            return F.conv(F.substring(keyed, 1, 15), 16, 10).cast("long")

        even = i % 2 == 0
        kept = F.when(even, state.b).otherwise(state.a)
        size = F.when(even, left).otherwise(right)
        moved = F.when(even, state.a).otherwise(state.b)
        moved = F.pmod(moved - hashed(kept) % size if inverse else moved + hashed(kept) % size, size).cast("long")
        return F.struct(F.when(even, moved).otherwise(state.a).alias("a"),
                        F.when(even, state.b).otherwise(moved).alias("b"))

    order = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if inverse else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(order, parts, step, lambda s: s.a * right + s.b)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value, which is computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walked(value: Column, step: Callable[[Column], Column], fits: Callable[[Column], Column]) -> Column:
    """Repeat a permutation until its result fits; this permutes the fitting values among themselves.

    At least a half of all values must fit, so that 64 steps are always enough.
    """
    def once(state: Column, _: Column) -> Column:
        return F.when(state.done, state).otherwise(
            _bound(step(state.value), lambda v: F.struct(v.alias("value"), fits(v).alias("done"))))

    start = F.struct(value.alias("value"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, once, lambda s: s.value)


def _power(n: Column) -> Column:
    """10**n for n up to 18."""
    return F.element_at(F.array(*(F.lit(10**i) for i in range(19))), (n + 1).cast("int"))


def _digits_permuted(digits: Column, tweak: str, secret: str, inverse: bool) -> Column:
    """Permute digit strings of up to 18 digits among those of the same length."""
    n = F.length(digits)
    half = F.floor(n / 2)
    moved = _permuted(digits.cast("long"), _power(n - half), _power(half), F.concat(F.lit(tweak), n.cast("string")),
                      secret, inverse)
    return F.lpad(moved.cast("string"), n, "0")


def _luhn_sum(digits: Column, doubled_from_right: int) -> Column:
    """Sum of digits where every second one, from that place on the right, is doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled_from_right, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
        .otherwise(F.coalesce(d.cast("int"), F.lit(0))))
    return F.aggregate(each, F.lit(0), lambda a, x: (a + F.coalesce(x, F.lit(0))).cast("int"))


def _refilled(shape: Column, digits: Column) -> Column:
    """The text ``shape`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(shape, ""), start, lambda s, c: F.when(
        c.rlike(r"^\d$"), F.struct(F.concat(s.out, F.substring(digits, s.next, F.lit(1))).alias("out"),
                                   (s.next + 1).alias("next")))
        .otherwise(F.struct(F.concat(s.out, c).alias("out"), s.next.alias("next"))), lambda s: s.out)


def _card(value: Column) -> Column:
    """The shortest part from the start, up to the end of a group, that is a card number; null if none is."""
    parts = F.array(*(F.regexp_extract(value, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(13, 20)))
    return F.get(F.filter(parts, lambda p: (p != "") & (_luhn_sum(F.regexp_replace(p, r"\D", ""), 1) % 10 == 0)), F.lit(0))


def _remainder_97(letters: Column) -> Column:
    """Remainder by 97 of a string of digits and capitals, where A is 10 and Z is 35."""
    return F.aggregate(F.split(letters, ""), F.lit(0), lambda r, c: F.when(
        c.rlike("^[0-9]$"), (r * 10 + c.cast("int")) % 97)
        .when(c.rlike("^[A-Z]$"), (r * 100 + F.ascii(c) - 55) % 97).otherwise(r).cast("int"))


def pseudonym(value: Column, secret: str, inverse: bool = False) -> Column:
    """The pseudonym of one found value, as struct(kind, value, rest).

    ``rest`` is what follows the value in the candidate. ``kind`` is null if it isn't valid.
    """
    digits = F.regexp_replace(value, r"\D", "")
    n = F.length(digits)

    # Card numbers: 13 to 19 digits; all but the check digit are permuted.
    def card_step(shape: Column) -> Column:
        number = F.regexp_replace(shape, r"\D", "")
        body = _digits_permuted(F.substring(number, F.lit(1), F.length(number) - 1), "card", secret, inverse)
        return _bound(body, lambda b: _refilled(shape, F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string"))))

    card = _bound(F.when(value.rlike(f"^{CARD}$"), _card(value)), lambda c: F.when(c.isNotNull(), F.struct(
        F.lit("card").alias("kind"), _walked(c, card_step, lambda v: _card(v) == v).alias("value"),
        F.substring(value, F.length(c) + 1, F.length(value)).alias("rest"))))

    # IBANs: the digits of the last 12 characters are permuted, the check digits computed anew.
    plain = F.regexp_replace(value, " ", "")
    tail = F.substring(F.regexp_replace(F.substring(plain, 5, 40), r"\D", ""), -12, 12)
    account = F.regexp_replace(F.substring(plain, 5, 40), r"\D", "")
    account = F.concat(F.substring(account, F.lit(1), F.length(account) - F.length(tail)),
                       _digits_permuted(tail, "iban", secret, inverse))
    bare = _refilled(F.substring(plain, 5, 40), account)
    control = F.lpad((98 - _remainder_97(F.concat(bare, F.substring(plain, 1, 2), F.lit("00")))).cast("string"), 2, "0")
    iban = _refilled(value, F.concat(control, account))
    is_iban = (value.rlike(f"^{IBAN}$") & (F.length(tail) > 1)
               & (_remainder_97(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))) == 1))

    # Phone numbers: country code and area stay, the subscriber's digits are permuted.
    own = F.least(n - 3, F.lit(7))
    phone = _refilled(value, F.concat(F.substring(digits, F.lit(1), n - own), _digits_permuted(
        F.substring(digits, n - own + 1, own), "phone", secret, inverse)))
    is_phone = value.rlike(f"^{PHONE}$") & n.between(8, 15) | value.rlike(f"^(?:{NATIONAL})$") & n.between(7, 12)

    # Social security numbers: area 001-899 but 666, group 01-99, serial 0001-9999.
    area, group, serial = (F.substring(digits, a, b).cast("long") for a, b in ((1, 3), (4, 2), (6, 4)))
    place = ((area - 1 - F.when(area > 666, 1).otherwise(0)) * 99 + group - 1) * 9999 + serial - 1
    moved = _permuted(place, F.lit(898 * 99), F.lit(9999), F.lit("ssn"), secret, inverse)
    new_area = F.floor(moved / (99 * 9999)) + 1
    new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
    ssn = F.concat_ws("-", F.lpad(new_area.cast("string"), 3, "0"),
                      F.lpad((F.floor(moved / 9999) % 99 + 1).cast("string"), 2, "0"),
                      F.lpad((moved % 9999 + 1).cast("string"), 4, "0"))
    is_ssn = value.rlike(f"^{SSN}$") & area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)

    # Addresses: four numbers up to 255, without leading zeros.
    four = F.split(value, r"\.")
    number = reduce(lambda a, i: a * 256 + F.get(four, F.lit(i)).cast("long"), range(1, 4), F.get(four, F.lit(0)).cast("long"))
    moved_ip = _permuted(number, F.lit(65536), F.lit(65536), F.lit("ipv4"), secret, inverse)
    ip = F.concat_ws(".", *(F.pmod(F.floor(moved_ip / 256**i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)))
    is_ip = value.rlike(f"^{IPV4}$") & F.forall(four, lambda x: (x.cast("int") <= 255) & (x.cast("int").cast("string") == x))

    # Dates: year-month-day, or day or month first with a slash or dot; the style stays.
    split = F.split(value, r"[./-]")
    iso = value.contains("-")
    mark = F.when(value.contains("/"), "/").otherwise(".")
    first, second = (F.lpad(F.get(split, F.lit(i)), 2, "0") for i in (0, 1))
    day_first, month_first = (F.try_to_date(F.concat_ws("-", F.get(split, F.lit(2)), *x), "yyyy-MM-dd")
                              for x in ((second, first), (first, second)))
    start = F.lit(FIRST_DAY).cast("date")
    american = ~iso & day_first.isNull()
    since = F.datediff(F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.coalesce(day_first, month_first)), start)

    def moved_day(since: Column, tweak: str) -> Column:
        return _permuted(since, F.lit(627), F.lit(233), F.lit(tweak), secret, inverse).cast("int")

    # With the month first, only days after the 12th can't be read as day first.
    new_day = F.date_add(start, F.when(american, _walked(
        since, lambda d: moved_day(d, "month first"), lambda d: F.dayofmonth(F.date_add(start, d)) > 12))
        .otherwise(moved_day(since, "date")))
    def written(d: Column) -> Column:
        day, month, year = (F.date_format(d, x) for x in ("dd", "MM", "yyyy"))
        return F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(F.concat(
            F.when(american, month).otherwise(day), mark, F.when(american, day).otherwise(month), mark, year))

    date = _bound(new_day, written)
    is_date = value.rlike(f"^{DATE}$") & since.between(0, DAYS - 1)

    found = F.when(F.lit(False), F.struct(F.lit("").alias("kind"), F.lit("").alias("value"), F.lit("").alias("rest")))
    for name, valid, new in (("iban", is_iban, iban), ("phone", is_phone, phone), ("ssn", is_ssn, ssn),
                             ("ipv4", is_ip, ip), ("date", is_date, date)):
        found = found.when(valid, F.struct(F.lit(name).alias("kind"), new.alias("value"), F.lit("").alias("rest")))
    found = found.otherwise(card)
    return F.coalesce(found, F.struct(F.lit(None).cast("string").alias("kind"), value.alias("value"), F.lit("").alias("rest")))


def pseudonymised(documents: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Documents with every valid number and date replaced by its pseudonym.

    Needs text; all other columns stay. Adds pseudonyms: the kind and new
    value of each replaced value, in order, and null if text is null.
    """
    text = F.col("text").cast("string")
    some = text.rlike(r"\d")
    found = F.when(some, F.regexp_extract_all(text, F.lit(f"({CANDIDATE})"), F.lit(1)))
    new = F.transform(found, lambda v: pseudonym(v, secret, inverse))
    between = F.when(some, F.split(text, CANDIDATE))
    joined = F.when(F.size("new") > 0, F.array_join(F.zip_with(
        "between", "new", lambda t, v: F.concat(F.coalesce(t, F.lit("")), F.coalesce(v.value, F.lit("")), F.coalesce(v.rest, F.lit("")))), ""))
    kept = F.transform(F.filter(F.coalesce("new", F.array()), lambda v: v.kind.isNotNull()),
                       lambda v: F.struct(v.kind.alias("kind"), v.value.alias("value")))
    return whole(documents, old=text, new=new, between=between).select(
        *(F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "pseudonyms")),
        F.coalesce(joined, "old").alias("text"), F.when(F.col("old").isNotNull(), kept).alias("pseudonyms"))


def restored(documents: DataFrame, secret: str) -> DataFrame:
    """Undo ``pseudonymised`` with the same secret."""
    return pseudonymised(documents, secret, inverse=True)
