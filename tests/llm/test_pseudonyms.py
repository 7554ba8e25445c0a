"""Test that pseudonymisation is format-preserving, consistent and reversible with only the key."""

import re
from datetime import date, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from weatherstream.llm import corpus, feistel, queries
from weatherstream.llm.pseudonyms import pseudonymise, restore

# The key and all PII in this file are synthetic.
KEY = "made-up key"
VALID_PII = {
    "Jo.Doe_77@mail3.example.com": "email",
    'token = "00112233445566778899aabbccddeeff00112233"': "secret",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "123-45-6789": "ssn",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034 EUR": "iban",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII = "4111111111111112 2023-02-29 1899-12-31 256.1.1.1 1.2.3.4.5 666-12-3456 version 4.0, a@b"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def passes_modulo_97(iban):
    rearranged = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def pseudonymise_texts(spark, texts, key=KEY):
    return sorted(pseudonymise(make_documents(spark, enumerate(texts)), key).collect())


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = list(map(list, product(range(3), range(10), range(7))))
    radices = lit([3, 10, 7])
    domain_df = spark.createDataFrame(
        [(digits,) for digits in domain], "digits array<long>"
    )
    permuted_df = domain_df.withColumn(
        "new", feistel.permute(col("digits"), radices, KEY, lit(""))
    )
    rows = permuted_df.select(
        "*", feistel.permute(col("new"), radices, KEY, lit(""), True)
    ).collect()
    assert sorted(permuted for _, permuted, _ in rows) == domain
    assert all(original == restored for original, _, restored in rows)
    assert sum(original == permuted for original, permuted, _ in rows) < 8


def test_pseudonyms_preserve_format_and_match_for_equal_values(spark):
    *individual, combined, invalid = pseudonymise_texts(
        spark, [*VALID_PII, " or ".join(VALID_PII), INVALID_PII]
    )
    pseudonyms = {value: row.text for value, row in zip(VALID_PII, individual)}
    assert [row.pii_kinds for row in individual] == [
        [kind] for kind in VALID_PII.values()
    ]
    assert all(
        pseudonyms[value] != value and layout(pseudonyms[value]) == layout(value)
        for value in VALID_PII
    )
    assert combined.text == " or ".join(pseudonyms.values())
    assert (invalid.text, invalid.pii_kinds) == (INVALID_PII, [])
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert pseudonyms["BE68 5390 0754 7034 EUR"].endswith(" EUR")
    assert pseudonyms["+1 (202) 555-0143"] == "+1 ({}) {}-{}".format(
        *pseudonyms["202-555-0143"].split("-")
    )
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert not {
        row.text for row in pseudonymise_texts(spark, VALID_PII, "another key")
    } & set(pseudonyms.values())


def test_pseudonyms_are_valid_and_distinct(spark):
    cards = [
        card for n in range(3000) if passes_luhn(card := str(4000000000000000 + n))
    ]
    lines = [
        f"{card} {date(1900, 1, 1) + timedelta(243 * n)} 198.51.{n // 2}.{n % 2} 665-01-{n + 1:04d}"
        for n, card in enumerate(cards)
    ]
    columns = list(zip(*(row.text.split() for row in pseudonymise_texts(spark, lines))))
    assert [len(set(column)) for column in columns] == [len(lines)] * 4
    for card, day, address, ssn in zip(*columns):
        assert passes_luhn(card) and 1900 <= date.fromisoformat(day).year < 2100
        assert ip_address(address) and not re.search(r"^(000|666|9)|-00-|0000$", ssn)


def test_only_valid_ibans_are_pseudonymised_and_remain_valid(spark):
    ibans = [
        f"NL{check_digits:02} TEST 0000 0000 {n:02}"
        for check_digits in range(2, 99)
        for n in range(30)
    ]
    pairs = zip(ibans, (row.text for row in pseudonymise_texts(spark, ibans)))
    changed = {
        original: pseudonym for original, pseudonym in pairs if original != pseudonym
    }
    assert list(changed) == list(filter(passes_modulo_97, ibans))
    assert len(set(changed.values())) == 30
    assert all(
        pseudonym.startswith("NL") and passes_modulo_97(pseudonym)
        for pseudonym in changed.values()
    )


def test_edge_case_rows_round_trip_exactly(spark):
    adversarial_text = "a" * 50_000 + " " + "1" * 50_000 + " " + "a." * 20_000
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"{generate_text(1, 30_000)}\n😀 " + "\n".join(VALID_PII)),
        (21, adversarial_text),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    pseudonymised_df = pseudonymise(docs, KEY)
    assert pseudonymised_df.columns == [*docs.columns, "pii_kinds"]
    assert [
        row.doc_id
        for row in pseudonymised_df.collect()
        if (row.doc_id, row.text) not in rows
    ] == [20]
    assert sort_rows(
        restore(pseudonymised_df, KEY).drop("pii_kinds").collect()
    ) == sort_rows(docs.collect())


def test_accepts_empty_table_and_rejects_empty_key(spark):
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ValueError):
        pseudonymise_texts(spark, [], key="")


def test_full_table_is_pseudonymised_without_python_udfs_or_shuffle(
    spark, data_root, capsys
):
    pseudonymised_df = queries.pseudonymised_documents(spark, data_root / "sf0.01")
    pseudonymised_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    docs = corpus.read_table(spark, data_root / "sf0.01", "documents").select(
        "doc_id", "text"
    )
    pii_pattern = re.compile(r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    before, after = (
        {value for row in df.collect() for value in pii_pattern.findall(row.text)}
        for df in (docs, pseudonymised_df)
    )
    invalid_cards = {
        n for n in before if n.isdigit() and not (n[0] in "23456" and passes_luhn(n))
    }
    assert (
        len(before) == len(after) > len(invalid_cards)
        and before & after == invalid_cards
    )
    restored_df = restore(pseudonymised_df, corpus.get_pseudonym_key()).select(
        "doc_id", "text"
    )
    assert sort_rows(restored_df.collect()) == sort_rows(docs.collect())
