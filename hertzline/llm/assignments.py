"""Detect literals assigned to sensitive names in code and configuration.

Documents mix prose with code in unknown languages, so the lexer searches for assignments anywhere
and parses only their right-hand sides. It supports ``=``, ``:=``, ``=>``, ``+=`` and ``:``, quoted
and typed names, XML elements, concatenation, and references to other names in the same document.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Identifier keywords, weighted by how strongly each indicates a secret value.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "pwd": 0.8,
    "pass": 0.7,
    "auth": 0.7,
    "authorization": 0.7,
    "bearer": 0.7,
}
# Words that indicate a secret when followed by "key".
SENSITIVE_KEY_QUALIFIERS = {
    "access",
    "account",
    "api",
    "encryption",
    "license",
    "master",
    "private",
    "signing",
}
# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = set(
    "count dir endpoint expiry field file header hint id label length limit method mode name path"
    " policy prompt size timeout type uri url".split()
)
MIN_LENGTH = 6

_ASSIGNMENT_TARGET = re.compile(
    r"""
    (?<![\w.$-]) [-$]{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']?\]?
    (?: :[ \t]*+ &?[A-Za-z][\w.\[\]]*+ (?=[ \t]++=[ \t]) )?
    [ \t]*+ (?P<operator> := | => | \+= | =(?!=) | :(?=[ \t"']) ) [ \t]*+
    | <(?P<element>[A-Za-z_][\w.-]*+)> (?P<content>[^<>\n]++) </(?P=element)>
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
    (?:\(\s*+)?
    (?: [bfru]{0,2} (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
      | [bfru]{0,2} (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
      | (?P<bare> \$\{[\w.-]++\} | (?:(?![&?][\w.-]++=|\+["'])[^\s"'`,;(){}<>\[\]])++ ) (?![(\[])
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:(?:\+|\.\.?[ \t]|\|\|)[\s\\]*+|(?=["']))""")
_NAME = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?")
_EMBEDDED_NAME = re.compile(r"\{\s?([A-Za-z_][\w.-]*+)\s?\}|\$([A-Za-z_]\w*+)")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"\$\w+|\$?\{.*\}|<.*>|%\w+%?|[x*.#-]*|(your|enter|insert)[\s_-].*"
    r"|changeme|example|placeholder|\[?redacted\]?|required|undefined|none|null|true|false",
    re.IGNORECASE,
)
# Letters, digits, symbols, and a change of case inside a word.
_CHARACTER_CLASSES = list(
    map(re.compile, [r"[^\W\d_]", r"\d", r"[^\w\s.,'-]", r"[a-z][A-Z]"])
)


class SensitiveLiteral(NamedTuple):
    """A literal's code point offsets, the sensitive name it is assigned to, and its score."""

    start: int
    end: int
    name: str
    score: float
    propagated: bool


@dataclass(eq=False)
class Assignment:
    """A target name with its directly assigned literals and the assignments it references.

    ``length`` and ``classes`` describe the constant-folded value, which is never materialized: a
    few lines that repeatedly double it could otherwise exhaust memory.
    """

    name: str
    operands: list[tuple[int, int, bool]]
    appends: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    length: int = 0
    classes: frozenset[int] = frozenset()
    quoted: bool = False

    def include(self, length: int, classes: frozenset[int], quoted: bool) -> None:
        """Merge an operand's length, character classes and quoting into the folded value."""
        self.length = min(self.length + length, 1 << 32)
        self.classes, self.quoted = self.classes | classes, self.quoted or quoted


def find_sensitive_literals(text: str, min_score: float) -> Iterator[SensitiveLiteral]:
    """Yield each literal that flows into a sensitive name, with its highest score.

    The score, from 0 to 1, is the name's weight times the likelihood that the folded value is a
    secret. Each assignment is visited once, so long reference chains and cycles add no extra cost.
    """
    assignments = list(lex_assignments(text))
    weights = {name: name_weight(name) for name in {node.name for node in assignments}}
    if not any(weights.values()):
        return
    _propagate_constants(text, assignments)
    scores = {
        node: weights[node.name] * _secret_likelihood(node) for node in assignments
    }
    visited = set()
    for target in sorted(assignments, key=scores.get, reverse=True):
        stack = [target] if scores[target] >= min_score and scores[target] else []
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack.extend(node.sources)
                for span in node.literals:
                    yield SensitiveLiteral(
                        *span, target.name, scores[target], node is not target
                    )


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, including those in quoted values like connection strings.

    Operands are (start, end, is_quoted) tuples.
    """
    pos = 0
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        pos = target.end()
        if target["element"]:
            yield Assignment(target["element"], [(*target.span("content"), True)])
            continue
        operands, operand = [], _OPERAND.match(text, pos)
        while operand:
            operands.append((*operand.span(operand.lastgroup), not operand["bare"]))
            if operand["bare"] and not _NAME.fullmatch(operand["bare"]):
                pos = operand.end()
                break
            concat_op = _CONCAT_OPERATOR.match(text, operand.end())
            has_next = concat_op and (concat_op[0].strip() or not operand["bare"])
            operand = has_next and _OPERAND.match(text, concat_op.end())
        if len(operands) > 1:
            pos = max(pos, operands[-1][0])
        yield Assignment(target["name"], operands, appends=target["operator"] == "+=")


def name_weight(name: str) -> float:
    """Score how strongly a name in snake, kebab, camel or dotted case indicates a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    if any(
        word == "key" and prev in SENSITIVE_KEY_QUALIFIERS
        for prev, word in zip(words, words[1:])
    ):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _propagate_constants(text: str, assignments: list[Assignment]) -> None:
    """Fold values, resolving each name to its latest prior assignment, or else to its first one."""
    bindings = {node.name: node for node in reversed(assignments)}
    for node in assignments:
        refs = [node.name] if node.appends else []
        for start, end, quoted in node.operands:
            value = text[start:end]
            if not quoted and (name := _NAME.fullmatch(value)) and name[1] in bindings:
                refs.append(name[1])
                continue
            refs.extend(
                braced or plain for braced, plain in _EMBEDDED_NAME.findall(value)
            )
            if not _PLACEHOLDER.fullmatch(value):
                node.literals.append((start, end))
                classes = (
                    i
                    for i, regex in enumerate(_CHARACTER_CLASSES)
                    if regex.search(value)
                )
                node.include(len(value), frozenset(classes), quoted)
        node.sources = [
            bindings[name] for name in refs if bindings.get(name, node) is not node
        ]
        bindings[node.name] = node
    for node in assignments:
        for source in node.sources:
            node.include(source.length, source.classes, source.quoted)


def _secret_likelihood(assignment: Assignment) -> float:
    """Score the folded value. Unquoted plain words are usually prose or external references."""
    if assignment.length < MIN_LENGTH:
        return 0.0
    if len(assignment.classes) > 1:
        return 1.0 if assignment.quoted else 0.8
    return 0.6 if assignment.quoted else 0.3
