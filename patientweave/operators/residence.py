"""Where patients lived on any day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def residence_timeline(patients: DataFrame) -> DataFrame:
    """The periods of each patient's address history, without gaps or overlaps between them.

    ``patients`` has ipp and adresses, the ordered history. An address covers the days from
    date_debut to date_fin, both included, or all later ones without date_fin. Those without
    date_debut, or that end before they start, cover none. Where several cover a day, the one
    that started last holds. Each row is a longest period in which the same address holds
    and equally many cover, with that number as covering; it is 0, and the address null, in a gap. A
    patient's last period has no date_fin if an address has none.

    Things change only on the days on which an address starts or has just ended. The work per
    patient grows with the square of the number of its distinct addresses, usually a few.
    """
    held = F.expr("filter(adresses, a -> a.date_debut is not null and (a.date_fin is null or a.date_fin >= a.date_debut))")
    days = "array_distinct(flatten(transform(held, a -> array(a.date_debut, date_add(a.date_fin, 1)))))"
    covers = "filter(held, a -> a.date_debut <= day and (a.date_fin is null or a.date_fin >= day))"
    # the list of covering addresses is wrapped in an array so that it is made once a day
    state = f"transform(array({covers}), c -> struct(day as date_debut, size(c) as covering, get(c, size(c) - 1) as place))[0]"
    changed = "i = 0 or s.covering <> states[i - 1].covering or not s.place <=> states[i - 1].place"
    until = "struct(s.date_debut, date_sub(get(changes, i + 1).date_debut, 1) as date_fin, s.covering, s.place)"
    rows = patients.select("ipp", held.alias("held")).where("size(held) > 0")
    rows = rows.withColumn("days", F.expr(f"array_sort(filter({days}, day -> day is not null))"))
    rows = rows.withColumn("states", F.expr(f"transform(days, day -> {state})"))
    rows = rows.withColumn("changes", F.expr(f"filter(states, (s, i) -> {changed})"))
    rows = rows.select("ipp", F.inline(F.expr(f"transform(changes, (s, i) -> {until})")))
    place = [F.col(f"place.{c}").alias(c) for c in ("ligne_adresse", "code_postal", "ville", "pays")]
    # what follows the last covered day is no gap
    return rows.where("covering > 0 or date_fin is not null").select("ipp", "date_debut", "date_fin", "covering", *place)
