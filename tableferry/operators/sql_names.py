"""Extract multipart identifiers from view and function SQL and classify them by role."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tableferry.functions.sqltext import STRING_OR_COMMENT
from tableferry.names import unquote

RELATION = "relation"
CALL = "call"
OTHER = "other"

_RAW_STRING = r"""[rR](?:'[^']*+'|"[^"]*+")"""
_IDENTIFIER = r"\w++|`(?:[^`]++|``)*+`"
_NAME = rf"(?:{_IDENTIFIER})(?:\s*+\.\s*+(?:{_IDENTIFIER}|\*))*+"
# A string literal is only treated as a name in a clause such as IDENTIFIER('sales.orders').
_NAME_IN_STRING = rf"""(?P<before>identifier\s*+\(\s*+['"](?={_NAME}['"]\s*+\)))"""
_TOKEN = re.compile(
    rf"(?si){_RAW_STRING}|{STRING_OR_COMMENT}|(?P<mark>[(),])|"
    rf"{_NAME_IN_STRING}?(?P<name>{_NAME})(?(before).\s*+\))"
)
_OPEN_PAREN = re.compile(r"\s*+\(")

# Keywords that end a FROM clause's relation list, or start a subquery in place of one.
_CLAUSE_KEYWORDS = frozenset(
    "select with where group having qualify window order sort cluster distribute limit "
    "union intersect except minus".split()
)


@dataclass(frozen=True)
class NameToken:
    """A multipart identifier with its offsets in the SQL text, its raw parts and its role."""

    start: int
    end: int
    parts: tuple[str, ...]
    role: str

    @property
    def words(self) -> tuple[str, ...]:
        """The identifier parts, unquoted and lowercased."""
        return tuple(unquote(part).lower() for part in self.parts)


@dataclass
class _ParenScope:
    """Parser state for one level of parentheses."""

    lists_relations: bool = False
    # Inside a call such as EXTRACT, FROM is followed by a value instead of a relation.
    is_query: bool = False


def extract_names(sql: str) -> list[NameToken]:
    """Return all identifiers and keywords outside string literals and comments, in order."""
    names = []
    scopes = [_ParenScope()]
    previous_text = "("
    expects_relation = False
    for token in _TOKEN.finditer(sql):
        scope, text = scopes[-1], token[0].lower()
        if token["mark"]:
            if text == "(":
                scopes.append(_ParenScope(lists_relations=expects_relation))
            elif text == ")" and len(scopes) > 1:
                scopes.pop()
            expects_relation = text != ")" and scopes[-1].lists_relations
        elif token["name"]:
            role = (
                RELATION if expects_relation and text not in _CLAUSE_KEYWORDS else OTHER
            )
            role = CALL if _OPEN_PAREN.match(sql, token.end()) else role
            parts = tuple(re.findall(rf"{_IDENTIFIER}|\*", token["name"]))
            names.append(NameToken(*token.span("name"), parts, role))
            scope.is_query |= text == "select" or (
                text == "from" and previous_text == "("
            )
            starts_from_clause = (
                text == "from" and scope.is_query and previous_text != "distinct"
            )
            if starts_from_clause or text in _CLAUSE_KEYWORDS:
                scope.lists_relations = starts_from_clause
            expects_relation = starts_from_clause or text in ("join", "table")
        else:
            continue
        previous_text = text
    return names
