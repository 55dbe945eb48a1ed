"""Webinar platform pages: webinars, sessions, registrants, attendees.

Pages are keyed ``(resource, parent_key, page_no)``; the counted version of a page is
its latest parseable landing.  Bodies are parsed with narrow declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.sources.pages import iso_instant, latest_pages, select_pages

SOURCE = "webinars"
KEY = ["resource", "parent_key", "page_no"]


def _latest(pages: DataFrame, resource: str) -> DataFrame:
    return latest_pages(select_pages(pages, SOURCE, resource), key=KEY)


def webinar_rows(pages: DataFrame) -> DataFrame:
    """One row per embedded webinar: key, first time slot, id, subject."""
    schema = ("_embedded struct<webinars: array<struct<webinarKey: string, webinarId: string, subject: string, "
              "times: array<struct<startTime: string, endTime: string>>>>>")
    w = _latest(pages, "webinars").select("parent_key", F.explode(F.from_json("body", schema)["_embedded"]["webinars"]).alias("w"))
    first = F.try_element_at(F.col("w.times"), F.lit(1))
    return w.select(
        F.col("w.webinarKey").alias("webinarkey"), iso_instant(first["startTime"]).alias("starttime"),
        iso_instant(first["endTime"]).alias("endtime"), F.col("w.webinarId").alias("webinarid"),
        F.col("w.subject").alias("subject"),
    )


def session_rows(pages: DataFrame) -> DataFrame:
    """One row per session of ``_embedded.sessionInfoResources`` (the id is spelled ``webinarID``)."""
    schema = ("_embedded struct<sessionInfoResources: array<struct<sessionKey: string, webinarKey: string, "
              "webinarID: string, startTime: string, endTime: string, registrantsAttended: bigint>>>")
    s = _latest(pages, "sessions").select(
        "parent_key", F.explode(F.from_json("body", schema)["_embedded"]["sessionInfoResources"]).alias("s"))
    return s.select(
        F.col("s.sessionKey").alias("sessionkey"), F.col("s.webinarKey").alias("webinarkey"),
        F.col("s.webinarID").alias("webinarid"), iso_instant(F.col("s.startTime")).alias("starttime"),
        iso_instant(F.col("s.endTime")).alias("endtime"), F.col("s.registrantsAttended").alias("registrantsattended"),
        "parent_key",
    )


def _array_body(latest: DataFrame, schema: str) -> DataFrame:
    """Elements of a body that is a JSON array; an object body (an error reply) gives none."""
    is_array = F.json_array_length("body").isNotNull()
    return latest.where(is_array).select(
        "parent_key", "page_no", "page_id", F.posexplode(F.from_json("body", f"array<struct<{schema}>>")).alias("pos", "e")
    )


def registrant_rows(pages: DataFrame) -> DataFrame:
    """One row per registrant with the parent webinar key."""
    schema = ("firstName: string, email: string, lastName: string, registrantKey: bigint, registrationDate: string, "
              "status: string, joinUrl: string, timeZone: string")
    r = _array_body(_latest(pages, "registrants"), schema)
    return r.select(
        F.col("e.firstName").alias("firstname"), F.col("e.email").alias("email"), F.col("e.lastName").alias("lastname"),
        F.col("e.registrantKey").alias("registrantkey"), iso_instant(F.col("e.registrationDate")).alias("registrationdate"),
        F.col("e.status").alias("status"), F.col("e.joinUrl").alias("joinurl"), F.col("e.timeZone").alias("timezone"),
        F.col("parent_key").alias("webinarkey"),
    )


ATTENDEE_SCHEMA = ("registrantKey: bigint, sessionKey: string, firstName: string, lastName: string, email: string, "
                   "attendanceTimeInSeconds: bigint, attendance: array<struct<joinTime: string, leaveTime: string>>")


def attendee_entries(pages: DataFrame) -> DataFrame:
    """Every attendee entry of array bodies, with its page, before validation."""
    return _array_body(_latest(pages, "attendees"), ATTENDEE_SCHEMA)


def attendee_rows(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(attendees, rejects)``: entries need both registrantKey and sessionKey.

    Join and leave come from the first attendance interval; both are null when the list
    is empty.  Rejected entries keep their page and position.
    """
    has_keys = F.col("e.registrantKey").isNotNull() & F.col("e.sessionKey").isNotNull()
    first = F.try_element_at(F.col("e.attendance"), F.lit(1))
    good = entries.where(has_keys).select(
        F.col("e.registrantKey").alias("registrantkey"), F.col("e.sessionKey").alias("sessionkey"),
        F.col("e.firstName").alias("firstname"), F.col("e.lastName").alias("lastname"), F.col("e.email").alias("email"),
        F.col("e.attendanceTimeInSeconds").alias("attendancetime"), iso_instant(first["joinTime"]).alias("jointime"),
        iso_instant(first["leaveTime"]).alias("leavetime"), "parent_key",
    )
    rejects = entries.where(~has_keys).select("page_id", "parent_key", "page_no", "pos", F.to_json("e").alias("entry"))
    return good, rejects


def attendance(webinars: DataFrame, sessions: DataFrame, registrants: DataFrame, attendees: DataFrame) -> DataFrame:
    """One row for each webinar: its sessions, who registered, attended and stayed away, and for how long.

    People are told apart by registrant key.  Every person of a webinar is one row before
    anything is counted, so no level multiplies another.
    """
    listed = webinars.where("webinarkey IS NOT NULL").select("webinarkey").distinct()
    held = sessions.where("sessionkey IS NOT NULL").select("webinarkey", "sessionkey").distinct()
    came = attendees.groupBy("sessionkey", "registrantkey").agg(
        F.coalesce(F.sum("attendancetime"), F.lit(0)).alias("seconds")).join(held, "sessionkey")
    people = came.select("webinarkey", "registrantkey", "seconds", F.lit(False).alias("registered")).union(
        registrants.select("webinarkey", "registrantkey", F.lit(None).cast("bigint"), F.lit(True)))
    each = people.groupBy("webinarkey", "registrantkey").agg(
        F.max("registered").alias("registered"), F.sum("seconds").alias("seconds"))
    known = F.col("registrantkey").isNotNull()
    counts = each.groupBy("webinarkey").agg(
        F.count_if(known & F.col("registered")).alias("registered"),
        F.count_if(known & F.col("seconds").isNotNull()).alias("attended"),
        F.count_if(known & F.col("registered") & F.col("seconds").isNull()).alias("no_shows"),
        F.sum("seconds").alias("attendance_seconds"))
    out = listed.join(held.groupBy("webinarkey").agg(F.count("*").alias("sessions")), "webinarkey", "left").join(
        counts, "webinarkey", "left")
    numbers = ["sessions", "registered", "attended", "no_shows", "attendance_seconds"]
    return out.select("webinarkey", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers]).withColumn(
        "attendance_rate", F.try_divide(F.col("registered") - F.col("no_shows"), F.col("registered")))


def attendance_by_email(attendees: DataFrame, participants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(people, rejects)`` of both webinar platforms, people told apart by e-mail address.

    ``participants`` are ``parent_key, record``, the record as JSON text.  Addresses are lower-cased
    without surrounding spaces; attendances without an ``@`` in theirs are rejected.
    """
    record = F.from_json("record", "user_email string, duration bigint, join_time string")
    joined = participants.select("parent_key", record.alias("r"))
    both = attendees.select(F.lit("webinars").alias("platform"), F.col("sessionkey").alias("session"), "email",
                            F.col("attendancetime").alias("seconds"), F.col("jointime").alias("joined")).union(
        joined.select(F.lit("meetings"), "parent_key", "r.user_email", "r.duration", iso_instant(F.col("r.join_time"))))
    address = F.lower(F.trim("email"))
    usable = F.coalesce(F.contains("email", F.lit("@")), F.lit(False))
    sessions = both.where(usable).groupBy(address.alias("email"), "platform", "session").agg(
        F.sum("seconds").alias("seconds"), F.max("joined").alias("joined"))
    people = sessions.groupBy("email").agg(
        F.count("session").alias("webinar_sessions"), F.coalesce(F.sum("seconds"), F.lit(0)).alias("webinar_seconds"),
        F.unix_millis(F.max("joined")).alias("last_webinar"))
    return people, both.where(~usable)


def registrants_of_parents(pages: DataFrame) -> DataFrame:
    """Registrants of listed webinars, stamped with the parent key (overwriting any value
    in the child).  Registrant pages of unlisted webinars and empty lists give nothing."""
    parents = webinar_rows(pages).select(F.col("webinarkey").alias("parent_key")).distinct()
    regs = _array_body(_latest(pages, "registrants"), "registrantKey: bigint, email: string, webinarKey: string")
    return regs.join(parents, "parent_key", "left_semi").select(
        F.col("parent_key").alias("webinarkey"), F.col("e.registrantKey").alias("registrantkey"),
        F.col("e.email").alias("email"),
    )
