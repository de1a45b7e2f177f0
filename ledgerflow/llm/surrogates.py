"""Replacement of personal data by surrogates.

Detected entities (e-mail addresses, telephone numbers, card and account numbers, IP addresses,
identity numbers, access tokens and names of persons) receive keyed surrogates of the same kind and
format: digits stand for digits, letters for letters of the same case, a woman's name for a woman's
name of the same script, and a valid check digit stays valid. Once a person is named in full, or by
title and surname, every other mention of these names in the document is replaced too. The same entity gets the same
surrogate in every document and spelling, and different entities get different ones: surrogates are
compared over the whole corpus, and of two that collide one is drawn again.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch

#: Given names by script and gender. Each list is replaced by a keyed rearrangement of itself.
GIVEN_NAMES = {
    "latin-f": "Alice Anna Barbara Carmen Charlotte Claire Elena Emily Emma Eva Hannah Ingrid Isabel Jennifer Julia "
               "Laura Linda Lucia Margaret Maria Marie Mary Olivia Patricia Sarah Sofia Sophie Susan".split(),
    "latin-m": "Andrew Antonio Carlos Charles Daniel David Diego Emil Felix Hans James John Jose Juan Karl Louis Lukas "
               "Manuel Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William".split(),
    "cyrillic-f": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic-m": "Александр Алексей Борис Владимир Дмитрий Иван Николай Сергей".split(),
}
#: Words that announce a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Sr Sra господин госпожа".split()
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve".split(),
    "cyrillic": "ба бе бо ва ве да де до ка ко ла ле ло ма ме мо на не но ра ре ро са се со та те то".split(),
}

#: Words that stand between given names and surnames.
PARTICLES = "von van der den de la del di da du le zu".split()
#: Words that begin with a capital in headings and are no surnames.
NO_SURNAMES = ("And At But By For From Had Has In Is Of On Or Said The To Was Will With Das Der Die Ist Mit Und War "
               "Dans El En Est Et La Las Le Les Los Pour Y В И На С").split()

_NAMES = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_GIVEN = rf"(?:(?:{'|'.join(_NAMES)}) )"
_CAPITAL = "[" + "".join(c for c in map(chr, (*range(0x41, 0x250), *range(0x400, 0x530))) if c.isupper()) + "]"
_WORD = rf"{_CAPITAL}[^\W\d_]+"
_PERSON = re.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\.? (?P<given>{_GIVEN}*)|(?P<first>{_GIVEN}+))(?:{_CAPITAL}\. ?)*(?:(?:{'|'.join(PARTICLES)}) )*"
    rf"(?P<surname>(?!(?:{'|'.join(NO_SURNAMES)}|[IVX]+)\b)(?:[DO]['’])?{_WORD}(?:-{_WORD})*)")
_CAPITALIZED = re.compile(rf"(?<![^\W\d_]){_WORD}")
_LETTERS = re.compile(r"[^\W\d_]{2,}")
#: How the access tokens of well-known services begin.
_ISSUER = re.compile(
    r"A[KS]IA(?=[0-9A-Z]{16})|AIza|gh[oprsu]_|github_pat_|glpat-|(?:sk|pk|rk)_(?:live|test)_|sk-(?:proj-|ant-)?|xox[abeprs]-"
    r"|npm_|hf_|pypi-|shpat_|dop_v1_|SG\.|ya29\.|eyJ")
_TOKEN = re.compile(
    rf"(?P<issued>(?<![\w])(?:{_ISSUER.pattern})[0-9A-Za-z_-]{{16,}}(?:\.[0-9A-Za-z_-]+)*)"
    r"|(?<![\w+/.-])(?!//)[0-9A-Za-z+/_-]{24,}={0,2}(?![\w+/-])|(?<=/)[0-9A-Za-z_-]{24,}(?![\w+-])", re.ASCII)
_LONG_RUN = re.compile(r"[0-9A-Za-z+/_.-]{19}")  # no token is shorter
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_TURN = re.compile(r"(?<=[a-z])[A-Z](?![a-z]{2})|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
_EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_NUMBERS = re.compile(
    r"(?P<secret>(?<![\w])(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,128}(?![\w]))"
    r"|(?P<iban>(?<![\w])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w]))"
    r"|(?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9]))"
    r"|(?P<card>(?<![\w.-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\w]|[.-][0-9]))"
    r"|(?P<identity>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
    r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![\w]|[.-][0-9]))")
#: Words before a number that make it a card or account number whatever its check digit.
_ANNOUNCED = re.compile(r"\b(?:card|account|karte|konto|carte|compte|tarjeta|cuenta|карт[аыу]|сч[её]т)[^\W\d_]*[^\d\n]{0,12}\Z", re.I)
_DIGIT = re.compile("[0-9]")


def _persons(text: str) -> list[tuple[int, int, str, str]]:
    """Find persons named in full or by title, and every other mention of their names."""
    found, known = [], {}
    for m in _PERSON.finditer(text):
        for part in ("surname", "given", "first"):
            for word in _LETTERS.finditer(m[part] or ""):
                name, start = word[0], m.start(part)
                kind = _NAMES[name] if part != "surname" else f"surname-{'cyrillic' if name[0] >= 'Ѐ' else 'latin'}"
                entity = (kind, name.lower() if part == "surname" else name)
                found.append((start + word.start(), start + word.end(), *entity))
                if part != "surname" or name not in known:
                    known[name] = known[name.upper()] = entity
    named = {entity[0] for entity in found}
    for m in _CAPITALIZED.finditer(text) if known else ():
        if m.start() not in named:
            name = m[0] if m[0] in known else m[0][:-1] if m[0][-1] in "sS" else ""  # a genitive
            if name in known:
                found.append((m.start(), m.start() + len(name), *known[name]))
    return found


def _is_token(m: re.Match) -> bool:
    """Whether a run of characters is an access token: its issuer's prefix shows it, or letters and digits that
    alternate more often than in words, names of variables and addresses."""
    return bool(m["issued"]) or 5 * len(_TURN.findall(m[0])) >= len(m[0]) and not _UUID.fullmatch(m[0])


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Find entities in order, without overlaps: start, end, kind and the value in a common spelling."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if _LONG_RUN.search(text):
        found += [(m.start(), m.end(), "token", m[0]) for m in _TOKEN.finditer(text) if _is_token(m)]
    if _DIGIT.search(text):
        for m in _NUMBERS.finditer(text):
            kind, value = m.lastgroup, re.sub(r"[^\w+.]" if m.lastgroup == "ip" else r"[^\w+]", "", m[0]).lower()
            if kind == "ip":
                if any(int(part) > 255 for part in value.split(".")):
                    continue
                value = ".".join(str(int(part)) for part in value.split("."))
            elif kind == "card" and _luhn(value) % 10 and not _ANNOUNCED.search(text, max(0, m.start() - 40), m.start()):
                continue  # a time stamp, a book number or another long number
            elif kind == "iban" and not _DIGIT.search(m[0][4:]):
                continue
            found.append((m.start(), m.end(), kind, value))
    if any(name in text for name in _NAMES) or any(title in text for title in TITLES):
        found += _persons(text)
    found.sort(key=lambda entity: (entity[0], -entity[1], entity[2]))
    kept, end = [], -1
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def _luhn(digits: str) -> int:
    """The Luhn sum; a valid number has a multiple of ten."""
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits))))


def _in_case(original: str, new: str) -> str:
    """Give each letter the case of the character that it replaces."""
    return "".join(b.upper() if a.isupper() else b for a, b in zip(original, new))


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Draw the surrogate of an entity, in the common spelling of its kind."""
    seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key, digest_size=64).digest()
    draws = int.from_bytes(seed, "big")

    def draw(choices):
        nonlocal draws
        if draws < 1 << 32:
            draws = int.from_bytes(hashlib.blake2b(seed + draws.to_bytes(4, "big"), key=key).digest(), "big")
        draws, at = divmod(draws, len(choices))
        return choices[at]

    def alike(text: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(draw("0123456789") if c.isdigit() else draw(letters) if c.isalpha() else c for c in text)

    if kind in GIVEN_NAMES:
        names = GIVEN_NAMES[kind]
        ring = sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=key).digest())
        return ring[(ring.index(value) + 1) % len(ring)]
    if kind.startswith("surname"):
        return "".join(draw(SYLLABLES[kind.split("-")[1]]) for _ in range(3 + attempt // 2))
    if kind == "email":
        local, domain = value.split("@", 1)
        name, top = domain.rsplit(".", 1)
        return f"{alike(local)}{alike('a' * (attempt // 2))}@{alike(name)}.{top}"
    if kind == "ip":
        version = ipaddress.ip_address(value).is_private
        first = "10" if version else str(draw(range(11, 127)))
        return ".".join([first, *(str(draw(range(1, 255))) for _ in range(3))])
    if kind == "secret":
        return alike(value, "abcdef")
    if kind == "token":
        issuer = _ISSUER.match(value)
        kept = issuer.end() if issuer else 0
        return value[:kept] + _in_case(value[kept:], alike(value[kept:]))
    if kind == "iban":
        body = alike(value[4:])
        number = "".join(str(int(c, 36)) for c in f"{body}{value[:2]}00")
        return f"{value[:2]}{98 - int(number) % 97:02d}{body}"
    if kind == "phone" and value.startswith("+"):
        return value[:2] + alike(value[2:])
    digits = alike(value)
    if kind == "card" and _luhn(value) % 10 == 0:
        digits = digits[:-1] + str((10 - _luhn(digits[:-1] + "0")) % 10)
    return digits


def render(original: str, kind: str, new: str) -> str:
    """Write a surrogate the way the original was written: its case, spaces and punctuation."""
    if kind in ("email", "ip") or kind in GIVEN_NAMES:
        return new.upper() if original.isupper() else new
    if kind.startswith("surname"):
        return new.upper() if original.isupper() else new.capitalize()
    if kind == "token":
        return new
    rest = iter(new.lstrip("+"))
    return _in_case(original, "".join(next(rest, "") if c.isalnum() else c for c in original))


def _detect(batches):
    for batch in batches:
        rows = {(doc_id, kind, value) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for _, _, kind, value in find_entities(text.as_py() or "")}
        columns = list(zip(*sorted(rows))) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.string())], names=["doc_id", "kind", "value"])


def _replace(key: bytes):
    def run(batches):
        for batch in batches:
            texts, counts = [], []
            for text, redrawn in zip(batch["text"], batch["redrawn"]):
                text = text.as_py()
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in redrawn.as_py() or ()}
                parts, last, entities = [], 0, find_entities(text or "")
                for start, end, kind, value in entities:
                    new = surrogate(key, kind, value, attempts.get((kind, value), 0))
                    parts += [text[last:start], render(text[start:end], kind, new)]
                    last = end
                texts.append("".join([*parts, text[last:]]) if entities else text)
                counts.append(len(entities))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                             names=["doc_id", "text", "n_replaced"])
    return run


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data in every text; returns ``doc_id``, ``text`` and ``n_replaced``.

    ``key`` keeps surrogates repeatable and must stay secret. A text without entities comes back
    unchanged, a null text stays null. Entities, not documents, are compared with each other; only
    those whose first surrogate collided travel back to their documents.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = scratch.keep(docs.mapInArrow(_detect, "doc_id long, kind string, value string"), "entities")

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *entity) for entity in zip(kinds, values, attempts)], dtype=object)

    entities = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    entities = scratch.keep(entities.withColumn("new", drawn("kind", "value", "attempt")), "surrogates")
    while True:
        taken = entities.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n"))
        losers = entities.join(taken.where("n > 1"), ["kind", "new"]).where("value <> first.value")
        losers = scratch.keep(losers.select("kind", "value", (F.col("attempt") + 1).alias("attempt")), "collisions")
        if losers.isEmpty():
            break
        again = losers.withColumn("new", drawn("kind", "value", "attempt"))
        after = scratch.keep(entities.join(losers, ["kind", "value"], "left_anti").unionByName(again), "surrogates")
        scratch.drop(entities, losers)
        entities = after
    redrawn = found.join(entities.where("attempt > 0"), ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("redrawn"))
    return docs.join(redrawn, "doc_id", "left").mapInArrow(_replace(key), "doc_id long, text string, n_replaced int")
