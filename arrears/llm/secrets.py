"""Secrets in texts: known patterns, and strings that compression finds new.

Fixed patterns find assignments to password-like names, access key ids and long
hexadecimal strings. Beside them, any long string near a word such as "key" or
"auth" is a candidate. What a string adds to the compressed size of the text around
it is its novelty. The compressor starts with a dictionary trained on common words
and on identifiers, file names and dates made of them. These cost little then, even
if they are new, while random keys cost almost their full length.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # whole runs of 24 characters or more
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = frozenset("pass password passwd passphrase passcode pwd secret secrets token tokens key keys apikey auth authorization "
                      "authentication authenticate cred creds credential credentials private bearer login".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")  # words, and the parts of names such as apiKey or SECRET_KEY
# Words that code and settings use.
IDENTIFIERS = (
    "access account address admin api app application array auth authorization base64 bearer bool boolean buffer build "
    "bytes cache certificate char class client code com config connection const content context cookie count create "
    "credential data database date debug default delete description development double email encoding endpoint error "
    "example false file float format function get github google hash header host html http https id identifier image "
    "index info input int integer json key label length license list local localhost login long map message method "
    "model name null number object option org output package page param password path port prefix private production "
    "public query read request response result return role root schema secret server service session set sha256 "
    "signature size source sql start state static status string system table task template test text time timestamp "
    "title token true type undefined update uri url user username uuid value var version void width window write xml")
# Words that are common in English prose.
PROSE = (
    "about after again against all also although among and another any around because become before began best between both "
    "business called children church city common could country course day different does door down during each early enough "
    "even every face fact family far feel first form found from general give good government great group hand have head help "
    "here high history home house important interest into just kind know large last later learn leave light like little long "
    "made make man many may matter members might more most much must national need never next night nothing now number often "
    "order other over own part people perhaps place point possible power present problem public quick right room same school "
    "second seem several should side since small social some special still such take tell than that their then there these "
    "they thing think this those though thought three through together toward turn under until very want water way well were "
    "what when where which while white who will with within without woman word work world would write year young your")
CONTEXT = 200
NEAR = 48
LEAST_NOVELTY = 0.765
DICTIONARY_BYTES, EXAMPLES, LEVEL = 16_384, 6_000, 19


@cache
def name_dictionary() -> bytes:
    """A compression dictionary for ordinary names: words joined as in sentences, identifiers, paths and file names."""
    rng, words = random.Random(0), f"{IDENTIFIERS} {PROSE}".split()
    styles, joints = (str.lower, str.lower, str.title, str.upper), "  _-/."
    endings = ("", "", "15", "1.0", "v2", "2023", "2024-01-15")
    examples = []
    for _ in range(EXAMPLES):
        style, joint = rng.choice(styles), rng.choice(joints)
        examples.append(f"{joint.join(map(style, rng.choices(words, k=rng.randint(3, 9))))} {rng.choice(endings)}".encode())
    return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()


class Novelty:
    """Compressed bytes that a string adds to its context, per character."""

    def __init__(self, dictionary: bytes | None = None) -> None:
        known = zstandard.ZstdCompressionDict(dictionary or name_dictionary())
        known.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)

        # Without some letters of ordinary frequency before it, a short text's letters are stored as they are.
        rng = random.Random(5)
        self.letters = "".join(rng.choices(f"{IDENTIFIERS} {PROSE}", k=100)) + " " + "".join(
            rng.choices(string.ascii_letters + string.digits + "_-./", k=8)) + " "

    def __call__(self, before: str, after: str, value: str) -> float:
        """The lesser of the bytes added to the text before the value and to the text after it."""
        def added(context: str) -> int:
            around = f"{self.letters}{context} "
            return len(self.compressor.compress(f"{around}{value}\n".encode())) - len(self.compressor.compress(f"{around}\n".encode()))

        return min(added(before), added(after)) / max(1, len(value))


def measure(text: str, start: int, end: int, novelty: Novelty) -> float:
    return novelty(text[max(0, start - CONTEXT):start], text[end:end + CONTEXT], text[start:end])


def is_sensitive(text: str) -> bool:
    """A word of the text, or a part of a name in it, speaks of credentials."""
    return any(part.lower() in SENSITIVE for part in NAME_PART.findall(text))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, ends exclusive, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_spans(text: str, novelty: Novelty) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, novelty) of all findings, by start and then kind.

    Pattern matches stay whatever their novelty; other candidates need a letter,
    a sensitive word close before or after them and enough novelty.
    """
    base = base_spans(text)
    found = [(kind, a, b, measure(text, a, b, novelty)) for a, b, kind in base]
    for m in CANDIDATE.finditer(text):
        value, (a, b) = m[0], m.span()
        if value.isdigit() or any(x < b and a < y for x, y, _ in base):
            continue
        if not (is_sensitive(text[max(0, a - NEAR):a]) or is_sensitive(text[b:b + NEAR])):
            continue
        if (new := measure(text, a, b, novelty)) >= LEAST_NOVELTY:
            found.append(("novel", a, b, new))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, findings) for every row; findings hold kind, start, end and novelty.

    Positions are code points of the whole text, ends exclusive. Null and empty
    texts have no findings; repeated rows stay; other columns are ignored.
    """
    finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])

    dictionary = name_dictionary()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in find_spans(value.as_py() or "", novelty)]
                     for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(finding))], ["doc_id", "findings"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id long, findings array<struct<kind: string, start: bigint, end: bigint, novelty: double>>")
