"""Secrets in texts: one pass of a combined automaton looks for all kinds at once.

Only a text in which some kind is found is read again, by that kind's own
automata, to fix the exact spans.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.automaton import compile_patterns
from paddock.llm.frames import map_texts
from paddock.llm.memo import worker_tables
from paddock.sources.tables import read_table


class Rule(NamedTuple):
    """A secret is ``lead`` followed by ``value``, which has at least ``least`` characters.

    Matches are leftmost, longest and non-overlapping; one with a shorter
    value is dropped after it was found, so nothing inside it counts either.
    ``rest`` may follow the value and then belongs to it.
    """

    kind: str
    lead: str
    value: str
    least: int = 1
    any_case: bool = False
    rest: str = ""


BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 12, True),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}"),
)
# What follows the first line of a private key: all up to its last line or, where that is missing, fields, long
# base64 lines and a short one.  Lines may be joined, indented, quoted or written with escaped line ends.
BLANK = r"""\x20\x09\x0D\x0A"'\\>#*"""
BREAK = rf"(\\[nrt]|[{BLANK}])"
FIELD = r"[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:\x20*[A-Za-z0-9,-]+"
KEY_BODY = (f"(([A-Za-z0-9+/={BLANK}]|{FIELD})*-----END [A-Z ]*PRIVATE KEY-----"
            f"|{BREAK}*({FIELD}{BREAK}+)*[A-Za-z0-9+/=]{{16,}}({BREAK}+[A-Za-z0-9+/=]{{16,}})*({BREAK}+[A-Za-z0-9+/=]{{1,15}})?)?")
RULES = BASE + (
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
    Rule("code_host", "", "gh[opusr]_[A-Za-z0-9]+", 40),
)
MASK = "[secret]"


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        whole = [(r.lead + r.value, r.any_case) for r in rules]
        self.all = compile_patterns(whole, anywhere=True)
        self.next_end = [compile_patterns([p], anywhere=True) for p in whole]
        self.back = [compile_patterns([p], backwards=True) for p in whole]
        self.ahead = [compile_patterns([(r.lead + r.value + r.rest, r.any_case)]) for r in rules]
        self.lead = [compile_patterns([(r.lead, r.any_case)]) for r in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of every secret in bytes, in that order."""
        found: list[tuple[int, int, int]] = []
        seen: set[int] = set()
        step, first, state = self.all.next, self.all.first_accepting, self.all.start
        for at, byte in enumerate(data):
            state = step[state + byte]
            if state >= first:
                for rule in self.all.accepts[state]:
                    if rule not in seen:
                        seen.add(rule)
                        found += self._spans(rule, data, at + 1)
        return sorted(found)

    def _spans(self, rule: int, data: bytes, end: int) -> list[tuple[int, int, int]]:
        """All spans of one rule, given where its first match can end."""
        out, done, search = [], 0, self.next_end[rule]
        while end:
            start = end - self.back[rule].longest(data, range(end - 1, done - 1, -1))
            done = start + self.ahead[rule].longest(data, range(start, len(data)))
            if done - start - self.lead[rule].longest(data, range(start, done)) >= self.rules[rule].least:
                out.append((start, rule, done))
            state, end = search.start, 0
            for at in range(done, len(data)):
                state = search.next[state + data[at]]
                if state >= search.first_accepting:
                    end = at + 1
                    break
        return out

    def find_in_characters(self, data: bytes) -> list[tuple[int, int, int]]:
        """Like ``find``, in code points of the decoded text."""
        found = self.find(data)
        at = chars = 0
        places = {}
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            chars += sum(1 for b in data[at:place] if b & 0xC0 != 0x80)
            at = place
            places[place] = chars
        return [(places[start], rule, places[end]) for start, rule, end in found]

    def masked(self, text: str) -> str:
        """``text`` with every stretch covered by secrets replaced by a mark."""
        out, done = [], 0
        for start, _, end in self.find_in_characters(text.encode("utf-8", "replace")):
            if start > done or not out:
                out += [text[done:start], MASK]
            done = max(done, end)
        return "".join(out) + text[done:]


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every text: a count of each basic kind and all spans as ``kind:start:end``.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the basic
    spans) and spans, which also has those of the further rules.  Offsets are
    code points, the end exclusive.  Null and empty texts have no secrets;
    repeated rows are scanned each by itself, and other columns are left out.
    """
    def make():
        s = worker_tables(Scanner, RULES)

        def scan(data: bytes) -> tuple:
            found = s.find_in_characters(data)
            named = [f"{s.rules[rule].kind}:{start}:{end}" for start, rule, end in found]
            base = ",".join(name for name, (_, rule, _) in zip(named, found) if rule < len(BASE))
            counts = [sum(1 for _, rule, _ in found if rule == i) for i in range(len(BASE))]
            return (*counts, sha256(base.encode()).hexdigest(), ",".join(named))

        return scan

    return map_texts(docs, ["doc_id"], "text", make,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; n_chars follows where there is one.

    Null texts stay null, and texts without secrets stay as they are.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        s = worker_tables(Scanner, RULES)
        return texts.map(lambda t: t if t is None else s.masked(t))

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens found in all documents, to be masked before training."""
    return find_secrets(read_table(spark, root, "documents"))
