"""Clients entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import connected_components
from tessera.workspace import stored

_OUTER_SPACE = r"\A\s+|\s+\z"


def _own_parts(name: Column, parts: int) -> Column:
    """``name`` cut into ``parts`` pieces, each with its number and the length of the name."""
    size = F.char_length(name)
    start = lambda i: F.floor(size * i / parts).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.concat_ws(
        "|", size, i, F.substring(name, start(i) + 1, start(i + 1) - start(i))))


def _possible_parts(name: Column, parts: int, edits: int) -> Column:
    """All that ``_own_parts`` can hold of a name at most ``edits`` away, one of whose pieces is unchanged."""
    size = F.char_length(name)
    shifts = F.sequence(F.lit(-edits), F.lit(edits))

    def of_size(other: Column) -> Column:
        start = lambda i: F.floor(other * i / parts).cast("int")
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.transform(
            F.filter(F.transform(shifts, lambda s: start(i) + s), lambda at: at >= 0),
            lambda at: F.concat_ws("|", other, i, F.substring(name, at + 1, start(i + 1) - start(i))))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits), of_size)))


def duplicate_clients(guests: DataFrame, edits: int = 2, few_names: int = 50) -> DataFrame:
    """Entries of clients who are entered more than once: ``client_id, group_id, entries``.

    Two entries are linked if they share an email or a phone number and their names are at most ``edits``
    inserted, deleted or replaced characters apart. Outer white space and case don't count, nor do a
    phone's separators or whether it begins with +33 or 0. Missing names and contacts match nothing.
    ``group_id`` is the smallest id among all entries linked directly or through others.

    Equal names at one contact are linked to the first entry, never to each other. Where up to
    ``few_names`` different names share a contact, all of these are compared. At a contact that more share,
    such as an agency's, only names are compared that have one of ``edits + 1`` pieces in common at about
    the same place, as any two so close must. The result doesn't depend on ``few_names``.
    """
    text = lambda column: F.lower(F.regexp_replace(column, _OUTER_SPACE, ""))
    phone = F.regexp_replace(F.regexp_replace(text("telephone"), r"\A\+33", "0"), "[^0-9]", "")
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), text("email").alias("value")),
                                F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("contact")
    entries = (guests.select("client_id", text("nom").alias("name"), contact)
               .where((F.col("name") != "") & (F.col("contact.value") != "")))
    names = stored(entries.groupBy("contact", "name").agg(F.min("client_id").alias("first")), "client-names")
    same = entries.join(names, ["contact", "name"]).select(F.col("client_id").alias("a"), F.col("first").alias("b"))

    shared = names.groupBy("contact").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    among = names.join(shared, "contact")
    few, whole = F.col("names") <= few_names, F.array(F.lit(""))
    own = F.explode(F.when(few, whole).otherwise(_own_parts(F.col("name"), edits + 1)))
    possible = F.explode(F.when(few, whole).otherwise(_possible_parts(F.col("name"), edits + 1, edits)))
    one = among.select("contact", own.alias("part"), F.col("name").alias("one"), F.col("first").alias("a"))
    two = among.select("contact", possible.alias("part"), F.col("name").alias("two"), F.col("first").alias("b"))
    close = (F.col("one") != F.col("two")) & (F.levenshtein("one", "two", edits) >= 0)
    near = one.join(two, ["contact", "part"]).where(close).select("a", "b")

    groups = connected_components(same.union(near))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("entries"))
    return (groups.join(sizes, "component")
            .select(F.col("node").alias("client_id"), F.col("component").alias("group_id"), "entries"))
