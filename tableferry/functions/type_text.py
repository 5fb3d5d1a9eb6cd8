"""Parse a nested type string, such as ``array<struct<a:int>>``, into its leaf types.

The string is split after every bracket and comma, and the tokens are folded over a stack with one
frame per open bracket. A frame holds its opening token, completed members and current member. Each
member records its text, plus the text and leaves of the last well-formed type nested in it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.arrays import let

_MEMBER_TYPE = "struct<text: string, nested: string, leaves: array<struct<path: string, leaf: string>>>"
_STACK_TYPE = f"array<struct<opening: string, members: array<{_MEMBER_TYPE}>, current: {_MEMBER_TYPE}>>"


def parse_leaf_types(type_text: Column) -> Column:
    """Return a map from each leaf path, such as ``.element.a``, to its type string.

    A malformed type is treated as a leaf. For duplicate paths, the first leaf is kept.
    """

    def deduplicate_by_path(leaves: Column) -> Column:
        return F.filter(
            leaves,
            lambda leaf, index: F.array_position(leaves.path, leaf.path) == index + 1,
        )

    tokens = F.regexp_extract_all(type_text, F.lit(r"\G[^<>(),]*+[<>(),]"), 0)
    stack = F.aggregate(tokens, _new_stack_frame(F.lit("")), _consume_token)
    leaves = let(stack[0].current, lambda root: _member_leaves(type_text, root))
    return F.map_from_entries(let(leaves, deduplicate_by_path))


def _consume_token(stack: Column, token: Column) -> Column:
    top = stack[0]
    delimiter = F.right(token, F.lit(1))
    text = F.concat(top.current.text, F.left(token, F.length(token) - 1))
    members = F.array_append(top.members, top.current.withField("text", text))
    parent = stack[1].withField(
        "current",
        let(members, lambda children: _close_stack_frame(stack, children, delimiter)),
    )
    popped = F.slice(stack, 2, F.size(stack))
    return (
        F.when(delimiter.isin("<", "("), F.concat(_new_stack_frame(token), stack))
        .when(
            delimiter == ",", F.concat(_new_stack_frame(top.opening, members), popped)
        )
        .when(
            F.size(stack) > 1, F.array_prepend(F.slice(stack, 3, F.size(stack)), parent)
        )
        .otherwise(stack)
    )


def _new_stack_frame(opening: Column, members: Column | None = None) -> Column:
    """Create a single-frame stack whose current member is empty."""
    empty_member = F.struct(F.lit(""), F.lit(None), F.lit(None))
    return F.array(
        F.struct(opening, F.array() if members is None else members, empty_member)
    ).cast(_STACK_TYPE)


def _close_stack_frame(stack: Column, members: Column, closing: Column) -> Column:
    """Close the top frame and return the updated current member of its parent frame."""
    opening = stack[0].opening
    type_prefix = F.regexp_extract(opening, r"(?:struct|array|map)<\z", 0)
    type_suffix = F.concat(F.array_join(members.text, ","), closing)

    def parse_field(member: Column, index: Column) -> Column:
        implicit_name = (
            F.when(type_prefix == "array<", "element")
            .when(index == 0, "key")
            .otherwise("value")
        )
        name_and_type = F.split(member.text, ":", 2)
        return F.when(type_prefix == "struct<", name_and_type).otherwise(
            F.array(implicit_name, member.text)
        )

    def prefix_leaf_paths(member: Column, field: Column) -> Column:
        return F.transform(
            _member_leaves(field[1], member),
            lambda leaf: leaf.withField(
                "path", F.concat(F.lit("."), field[0], leaf.path)
            ),
        )

    fields = F.transform(members, parse_field)
    arity = (
        F.when(type_prefix == "array<", 1)
        .when(type_prefix == "map<", 2)
        .when(type_prefix != "", F.size(members))
    )
    is_complete = F.forall(
        fields, lambda field: (F.size(field) == 2) & ~F.array_contains(field, "")
    )
    is_well_formed = (closing == ">") & (F.size(members) == arity) & is_complete
    return F.struct(
        F.concat(stack[1].current.text, opening, type_suffix),
        F.when(is_well_formed, F.concat(type_prefix, type_suffix)),
        F.when(
            is_well_formed, F.flatten(F.zip_with(members, fields, prefix_leaf_paths))
        ),
    ).cast(_MEMBER_TYPE)


def _member_leaves(type_text: Column, member: Column) -> Column:
    """Return the member's leaves if its last nested type equals ``type_text``, else a single leaf."""
    single_leaf = F.array(F.struct(F.lit("").alias("path"), type_text.alias("leaf")))
    return F.when(type_text == member.nested, member.leaves).otherwise(single_leaf)
