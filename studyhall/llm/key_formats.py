"""Structural checks that detect private keys in decoded bytes and signed tokens in strings."""

import base64
import json
import re
from collections.abc import Iterator

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# A DER key starts with a SEQUENCE tag and length, followed by either a version or an algorithm identifier.
_DER_HEADER = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82..)(?:\x02\x01[\x00\x01]|\x30\x81?.\x06)", re.DOTALL
)

# Valid JSON Web Signature lengths in bytes, by algorithm.
_RSA_SIGNATURE_LENGTHS = range(128, 1025, 64)
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    "RS256": _RSA_SIGNATURE_LENGTHS,
    "RS384": _RSA_SIGNATURE_LENGTHS,
    "RS512": _RSA_SIGNATURE_LENGTHS,
    "PS256": _RSA_SIGNATURE_LENGTHS,
    "PS384": _RSA_SIGNATURE_LENGTHS,
    "PS512": _RSA_SIGNATURE_LENGTHS,
}


def has_key_header(prefix: bytes) -> bool:
    """Check for an OpenSSH or DER key header, as a prefilter before decoding the rest of a candidate."""
    return prefix.startswith(_OPENSSH_MAGIC) or bool(_DER_HEADER.match(prefix))


def match_private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None. Trailing bytes are ignored."""
    try:
        return (
            _parse_openssh_key(data)
            if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC
            else _parse_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(token: str) -> bool:
    """Check that ``token`` is ``header.payload.signature`` with a signature length valid for the header's algorithm."""
    try:
        header, _, signature = (
            base64.urlsafe_b64decode(part + "==") for part in token.split(".")
        )
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), []
    )


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` on reads past the end of the buffer."""

    def __init__(self, data: bytes):
        self._data, self.position = data, 0

    def take(self, count: int) -> bytes:
        self.position += count
        if self.position > len(self._data):
            raise ValueError("a length reaches beyond its container")
        return self._data[self.position - count : self.position]

    def ssh_string(self) -> bytes:
        return self.take(int.from_bytes(self.take(4)))

    def der_element(self) -> tuple[int, bytes]:
        tag, length = self.take(2)
        return tag, self.take(
            length if length < 0x80 else int.from_bytes(self.take(length - 0x80))
        )

    def der_elements(self) -> Iterator[tuple[int, bytes]]:
        while self.position < len(self._data):
            yield self.der_element()


def _parse_der_key(data: bytes) -> tuple[str, int] | None:
    reader = _ByteReader(data)
    tag, content = reader.der_element()
    kind = (
        _classify_der_key(list(_ByteReader(content).der_elements()))
        if tag == _SEQUENCE
        else None
    )
    return kind and (kind, reader.position)


def _classify_der_key(fields: list[tuple[int, bytes]]) -> str | None:
    """Return the kind of private key that the DER fields encode, or None.

    Unencrypted private keys start with a version number, which public keys and certificates lack.
    """
    tags = [tag for tag, _ in fields]
    values = [int.from_bytes(content) for _, content in fields]
    if tags == [_INTEGER] * 9 and values[0] == 0 and values[1] == values[4] * values[5]:
        return "rsa_key"
    if (
        tags[:2] == [_INTEGER, _OCTET_STRING]
        and values[0] == 1
        and 20 <= len(fields[1][1]) <= 72
    ):
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]
        and values[0] <= 1
        and _is_algorithm_identifier(fields[1][1])
    ):
        return (
            "pkcs8_key"
            if len(list(_ByteReader(fields[2][1]).der_elements())) == 1
            else None
        )
    if (
        tags == [_SEQUENCE, _OCTET_STRING]
        and _is_algorithm_identifier(fields[0][1], _SEQUENCE)
        and len(fields[1][1]) >= 48
    ):
        return "encrypted_key"
    return None


def _is_algorithm_identifier(content: bytes, *parameter_tags: int) -> bool:
    tags = [tag for tag, _ in _ByteReader(content).der_elements()]
    return tags[: 1 + len(parameter_tags)] == [_OBJECT_ID, *parameter_tags]


def _parse_openssh_key(data: bytes) -> tuple[str, int] | None:
    reader = _ByteReader(data)
    reader.take(len(_OPENSSH_MAGIC))
    cipher, _, _ = reader.ssh_string(), reader.ssh_string(), reader.ssh_string()
    key_types = [
        _ByteReader(reader.ssh_string()).ssh_string()
        for _ in range(int.from_bytes(reader.take(4)))
    ]
    private = _ByteReader(reader.ssh_string())
    # An unencrypted private section starts with two identical check integers, then repeats the key type.
    is_valid = cipher != b"none" or (
        private.take(4) == private.take(4) and private.ssh_string() in key_types
    )
    return ("openssh_key", reader.position) if key_types and is_valid else None
