"""All keys, tokens and passwords in this module are synthetic test data and grant no access."""

import base64
import json
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts
from tests.support import get_physical_plan
from trailhouse.llm.key_formats import detect_private_key_format
from trailhouse.llm.secret_scan import PATTERN_KINDS, find_secrets, find_secrets_in_text


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    width = (len(content).bit_length() + 7) // 8
    length = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + width]) + len(content).to_bytes(width)
    )
    return bytes([tag]) + length + content


def encode_der_integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, line_end: str = "\n") -> str:
    return line_end.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header: object, *parts: bytes) -> str:
    return (
        b".".join(map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts]))
        .decode()
        .replace("=", "")
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets_in_text(text)
        if kind not in PATTERN_KINDS
    ]


P = 2**521 - 1
Q = 2**607 - 1
SEED = bytes(range(200, 232))
ED25519 = encode_der(6, bytes.fromhex("2b6570"))
PBES2 = encode_der(6, bytes.fromhex("2a864886f70d01050d"))
RSA = encode_der(0x30, encode_der_integers(0, P * Q, 65537, 5, P, Q, 7, 9, 11))
OPENSSH = (
    encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ed", SEED),
        b"samesame" + encode_ssh_strings(b"ed", SEED, SEED),
    )
)
OPENPGP_PUBLIC = b"\x04time\x16\x03oid" + (263).to_bytes(2) + b"\x40" + SEED
OPENPGP = OPENPGP_PUBLIC + b"\0" + (256).to_bytes(2) + SEED + b"ck"
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, encode_der_integers(0, 6 * P + 1, P, 2, 3, 4)),
    "ec_key": encode_der(
        0x30, encode_der_integers(1), encode_der(4, SEED), encode_der(0xA0, ED25519)
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der_integers(0),
        encode_der(0x30, ED25519),
        encode_der(4, encode_der(4, SEED)),
    ),
    "encrypted_key": encode_der(
        0x30, encode_der(0x30, PBES2, encode_der(0x30)), encode_der(4, SEED * 2)
    ),
    "openssh_key": b"openssh-key-v1\0" + OPENSSH,
    "openpgp_key": bytes([0x94, len(OPENPGP)])
    + OPENPGP
    + b"\xcd\x06nobody"
    + b"\xc2\xc0\x40"
    + SEED * 8,
}
SIGNED_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, b'{"sub":"nobody"}', SEED)
ENCRYPTED_JWT = make_jwt(
    {"alg": "dir", "enc": "A256GCM"}, b"", SEED[:12], SEED, SEED[:16]
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_key\" :  'abc.de'", [("assign", 2, 21)]),
        ("passwd=12345 secret\t=123456 toKen 123456", []),
        ("ſecret=123456 toKen=123456", []),
        ("token=token =abcdef", []),
        (f"secret=AKIA{'B' * 16}", [("assign", 0, 27), ("access", 7, 27)]),
        (f"AKIA{'B' * 15} {'a' * 23} {'A' * 30}", []),
        (f"g{'0f' * 12}g", [("hex", 1, 25)]),
    ],
)
def test_patterns(text, expected):
    assert find_secrets_in_text(text) == expected


@pytest.mark.parametrize("kind", KEYS)
def test_key_is_validated_in_every_encoding_only_when_intact(kind):
    encoders = [
        armoured,
        lambda key: armoured(key, "\\n"),
        b64,
        bytes.hex,
        lambda key: b64(armoured(key).encode()),
    ]
    for encode in encoders:
        assert find_validated_secrets(f"é, {encode(KEYS[kind])} and so on") == [
            (kind, encode(KEYS[kind]))
        ]
        assert find_validated_secrets(encode(KEYS[kind][:-1])) == []
    assert find_validated_secrets(b64(KEYS[kind] + b"\0")) == []


@pytest.mark.parametrize(
    "line_end",
    ["\r\n", " ", "\n# ", "\n// ", "\n * ", "\n> ", '\\n" +\n    "', "\\\\n", "',\n'"],
)
def test_pem_block_is_validated_in_comments_quotes_and_string_literals(line_end):
    for block in (armoured(RSA, line_end), armoured(RSA, line_end).replace("/", "\\/")):
        assert find_validated_secrets(f'pem("{block}")') == [("rsa_key", block)]


def test_armour_headers_and_checksum_are_excluded_from_payload():
    begin, *lines, end = armoured(KEYS["openpgp_key"]).split("\n")
    block = "\n".join([begin, "Comment: made-up key", "", *lines, "=AbCd", end])
    assert find_validated_secrets(block) == [("openpgp_key", block)]


@pytest.mark.parametrize("after", ["", "\n", "\nand so on"])
def test_line_wrapped_key_is_validated_without_armour(after):
    encoded_keys = [
        (kind, encode(key)) for kind, key in KEYS.items() for encode in (b64, bytes.hex)
    ]
    for kind, encoded in [*encoded_keys, ("rsa_key", b64(armoured(RSA).encode()))]:
        for width in (60, 64, 70, 76):
            lines = "\n  ".join(textwrap.wrap(encoded, width))
            assert find_validated_secrets(f"tls: |\n  {lines}{after}") == [
                (kind, lines)
            ]


@pytest.mark.parametrize(
    "piece",
    ["-----BEGIN A-----", "-----BEGIN A----- - ", "A" * 64 + " ", "A" * 77 + " ", "\\"],
)
def test_ignores_megabyte_of_partial_matches(piece):
    assert (
        find_validated_secrets(
            f"-----BEGIN A-----{piece * (2**20 // len(piece))}-----END A-----"
        )
        == []
    )


def test_public_keys_and_malformed_secrets_are_not_reported():
    public_key = encode_der(
        0x30, encode_der(0x30, ED25519), encode_der(3, b"\0" + SEED)
    )
    wrong_primes = encode_der(
        0x30, encode_der_integers(0, P * Q + 2, 65537, 5, P, Q, 7, 9, 11)
    )
    wrong_inner_length = encode_der(
        0x30,
        encode_der_integers(0),
        encode_der(0x30, ED25519),
        encode_der(4, b"\x04\x21" + SEED),
    )
    tokens = [
        make_jwt({"alg": "HS256"}, b"{}", SEED[:31]),
        make_jwt({"typ": "no alg"}, b"{}", SEED),
        f"ey{'x' * 30}.a.b",
    ]
    public_only_packets = [
        bytes([header, len(OPENPGP_PUBLIC)]) + OPENPGP_PUBLIC for header in (0x94, 0x98)
    ]
    blocks = map(
        armoured,
        [public_key, wrong_primes, wrong_inner_length, SEED * 3, *public_only_packets],
    )
    assert find_validated_secrets(" ".join([*blocks, *tokens])) == []


def test_jwt_match_excludes_trailing_text():
    assert find_validated_secrets(f"Use {SIGNED_JWT}.Then {ENCRYPTED_JWT}.") == [
        ("web_token", SIGNED_JWT),
        ("web_token", ENCRYPTED_JWT),
    ]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=3))
def test_corrupted_key_never_raises(key, offset, replacement):
    assert detect_private_key_format(
        key[:offset] + replacement + key[offset + 1 :]
    ) in (None, *KEYS)


def test_dataframe_scan_matches_single_text_scan(spark):
    wrapped_rsa = encode_der(
        0x30, encode_der_integers(0), encode_der(0x30, ED25519), encode_der(4, RSA)
    )
    texts = [
        SIGNED_JWT,
        armoured(wrapped_rsa),
        b64(RSA),
        "TOKEN: abcdef",
        f"AKIA{'0' * 16}",
        "ab" * 12,
    ]
    texts = [f"{'clean ' * 50_000}{text}" for text in texts]
    scanned_df = find_secrets(create_corpus_from_texts(spark, texts))
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert all(
        row.secrets == find_secrets_in_text(row.text) != []
        for row in scanned_df.collect()
    )


def test_edge_case_rows_keep_input_columns_and_have_no_secrets(odd_docs, no_docs):
    actual = [
        (row.secrets, row["odd.name"], row.row)
        for row in find_secrets(odd_docs).collect()
    ]
    assert actual == [([], "own odd.name", "own row")] * len(EDGE_CASE_ROWS)
    assert find_secrets(no_docs).collect() == []
