"""PII formats: how each is detected, validated, and encoded as a mixed-radix number.

`write` returns a valid value with the same layout for any digits within the radices. Permuting
the digits therefore permutes the valid values, and a pseudonym is detected as the same PII kind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from weatherstream.functions.evaluation import let

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_MIN_DATE = "1900-01-01"
# The product of these radices is the number of days from 1900 through 2099.
_DAY_RADICES = (17, 4297)
_OCTET = r"(?:0|[1-9]\d{0,2})"
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}


class PiiFormat:
    """Base PII format, which replaces each character with one from the same alphabet."""

    name: str
    # A match must not span lines and must contain a digit, "@", "=" or ":".
    pattern: str
    alphabets: tuple[str, ...] = (_DIGITS,)
    # Capture groups: preserved prefix, body to replace, preserved suffix.
    parts = r"()(.*)()"

    def is_valid(self, value: Column) -> Column:
        """Check whether a match of `pattern` is a valid value."""
        return lit(True)

    def read(self, value: Column) -> Column:
        """Encode `value` as an array of (`digit`, `radix`) structs."""
        symbols = regexp_extract_all(lower(self._part(value, 2)), lit(self._symbol), 0)
        return transform(symbols, self._place_of)

    def write(self, value: Column, digits: Column) -> Column:
        """Decode mixed-radix `digits` into a string with the same layout as `value`."""
        body = self._part(value, 2)
        symbol_pattern = f"(?i){self._symbol}"
        symbols = zip_with(
            regexp_extract_all(body, lit(symbol_pattern), 0), digits, self._replaced
        )
        body = interleave(split(body, symbol_pattern), symbols)
        return concat(self._part(value, 1), body, self._part(value, 3))

    @property
    def _symbol(self) -> str:
        return f"[{''.join(self.alphabets)}]"

    def _part(self, value: Column, group: int) -> Column:
        return regexp_extract(value, f"^{self.parts}$", group)

    def _alphabet_of(self, symbol: Column) -> Column:
        return coalesce(
            *(
                when(lit(alphabet).contains(symbol), alphabet)
                for alphabet in self.alphabets
            )
        )

    def _place_of(self, symbol: Column) -> Column:
        alphabet = self._alphabet_of(symbol)
        return _digit_with_radix(position(symbol, alphabet) - 1, F.length(alphabet))

    def _replaced(self, symbol: Column, digit: Column) -> Column:
        replacement = substring(
            self._alphabet_of(lower(symbol)), (digit + 1).cast("int"), 1
        )
        return when(symbol == lower(symbol), replacement).otherwise(upper(replacement))


class Email(PiiFormat):
    """An email address. Alphanumerics before the last dot are replaced.

    The mapping is case-insensitive, and the original case is preserved.
    """

    name = "email"
    pattern = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
    alphabets = (_DIGITS, _LETTERS)
    parts = r"()(.*)(\.\w+)"


class Secret(PiiFormat):
    """A credential of at least 32 hex digits assigned to a name such as `token` or `password`."""

    name = "secret"
    pattern = (
        r"""(?i:token|secret|key|password)["']? ?[=:] ?["']?\p{XDigit}{32,}+(?!\w)"""
    )
    alphabets = (_DIGITS, "abcdef")
    parts = r"(.*[=:])(.*)()"


class IPv4Address(PiiFormat):
    """An IPv4 address. Each octet keeps its number of digits and stays below 256."""

    name = "ip_address"
    pattern = rf"(?<!\w)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"

    def is_valid(self, value: Column) -> Column:
        return array_max(_split_numbers(value)) <= 255

    def read(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            radix = when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
            return _digit_with_radix(octet - self._lowest_like(octet), radix)

        return transform(_split_numbers(value), encode_octet)

    def write(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            _split_numbers(value),
            digits,
            lambda octet, digit: self._lowest_like(octet) + digit,
        )
        return array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _lowest_like(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


class Date(PiiFormat):
    """A valid date from 1900 through 2099, formatted as 2024-12-31, 31.12.2024 or 12/31/2024."""

    name = "date"
    pattern = r"(?<!\w)(?<!\d[./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![./-]?\d)"

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)

    def read(self, value: Column) -> Column:
        high, low = _DAY_RADICES
        return let(
            self._day_number(value),
            lambda n: array(
                _digit_with_radix(floor(n / low), lit(high)),
                _digit_with_radix(n % low, lit(low)),
            ),
        )

    def write(self, value: Column, digits: Column) -> Column:
        day_offset = (digits[0] * _DAY_RADICES[1] + digits[1]).cast("int")
        iso_date = date_add(lit(_MIN_DATE).cast("date"), day_offset).cast("string")
        layout = when(value.contains("."), "$3.$2.$1").when(
            value.contains("/"), "$2/$3/$1"
        )
        return regexp_replace(
            iso_date, lit(r"(\d+)-(\d+)-(\d+)"), layout.otherwise("$0")
        )

    @staticmethod
    def _day_number(value: Column) -> Column:
        value = regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
        value = regexp_replace(value, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
        return datediff(value.try_cast("date"), lit(_MIN_DATE).cast("date"))


class SocialSecurityNumber(PiiFormat):
    """A US Social Security number. No part is zero, and the area is below 900 and not 666."""

    name = "ssn"
    pattern = r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)"

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike(r"^(?:000|666|9)|-00-|0000$")

    def read(self, value: Column) -> Column:
        area, group, serial = (_split_numbers(value)[part] for part in range(3))
        area_index = area - when(area > 666, 2).otherwise(1)
        digit_radix_pairs = zip((area_index, group - 1, serial - 1), (898, 99, 9999))
        return array(
            *(
                _digit_with_radix(digit, lit(radix))
                for digit, radix in digit_radix_pairs
            )
        )

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Iban(PiiFormat):
    """An uppercase IBAN with optional spaces. Pseudonyms keep the country code and pass mod-97."""

    name = "iban"
    pattern = r"(?<!\w)(?=[A-Z][A-Z]\d\d)(?:{})(?!\w)".format(
        "|".join(
            rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        )
    )
    alphabets = (_DIGITS, _LETTERS)
    parts = r"(....)(.*)()"

    def is_valid(self, value: Column) -> Column:
        return substring(value, 3, 2) == self._check_digits(value)

    def write(self, value: Column, digits: Column) -> Column:
        rewritten = super().write(value, digits)
        return let(rewritten, lambda iban: overlay(iban, self._check_digits(iban), 3))

    @staticmethod
    def _check_digits(value: Column) -> Column:
        """Compute check digits so that account, country and check digits together are 1 mod 97."""

        def update_remainder(remainder: Column, symbol: Column) -> Column:
            return (
                concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97
            )

        rearranged = regexp_replace(value, r"^(..)..(.*)$", "$2 $1 00")
        symbols = regexp_extract_all(rearranged, lit(r"\w"), 0)
        return format_string("%02d", 98 - aggregate(symbols, lit(0), update_remainder))


class PaymentCard(PiiFormat):
    """A payment card number. Pseudonyms keep the first digit (2 to 6) and pass the Luhn check."""

    name = "card"
    pattern = r"(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
    parts = r"(\d)(.*)(\d)"

    def is_valid(self, value: Column) -> Column:
        return (self._luhn_sum(value) % 10 == 0) & value.rlike("^[2-6]")

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(body: Column) -> Column:
            check_digit = pmod(-self._luhn_sum(concat(body, lit("0"))), lit(10))
            return concat(body, check_digit.cast("string"))

        return let(
            regexp_replace(super().write(value, digits), r"\d$", ""), append_check_digit
        )

    @staticmethod
    def _luhn_sum(value: Column) -> Column:
        digits = regexp_extract_all(reverse(value), lit(r"\d"), 0).cast("array<int>")
        terms = transform(digits, lambda digit, index: digit * (1 + index % 2))
        return aggregate(
            terms, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")
        )


class PhoneNumber(PiiFormat):
    """An international phone number of 8 to 15 digits, or a North American one with separators.

    Up to ten trailing digits are replaced. The first digit after a plus sign is always preserved.
    """

    name = "phone"
    pattern = (
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d)(?!\w)"
    )
    parts = r"(\+\d.*?|(?!\+).*?)((?:\D*\d){1,10})()"

    def is_valid(self, value: Column) -> Column:
        return ~value.startswith("+0")


FORMATS = (
    Email(),
    Secret(),
    IPv4Address(),
    Date(),
    SocialSecurityNumber(),
    Iban(),
    PaymentCard(),
    PhoneNumber(),
)


def interleave(segments: Column, values: Column) -> Column:
    """Interleave n + 1 `segments` with n `values` and concatenate them into one string."""
    return array_join(zip_with(segments, values, lambda a, b: concat_ws("", a, b)), "")


def _digit_with_radix(digit: Column, radix: Column) -> Column:
    return struct(digit.cast("long").alias("digit"), radix.cast("long").alias("radix"))


def _split_numbers(value: Column) -> Column:
    return split(value, r"\D").cast("array<long>")
