"""Flatten usable service replies into staging rows with ``from_xml``.

Each endpoint has one narrow schema naming only the elements read, so
unknown elements are skipped, element order does not matter and parsing
stays in the JVM. Positions are 0-based among same-named siblings
(``posexplode`` of the repeated element). Text loses outer white space and
empty text becomes null; timestamps keep their clock time and drop any zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.functions import clean_text, parse_bool, parse_date, parse_ts

XML_OPTIONS = {"attributePrefix": "_", "valueTag": "_VALUE", "mode": "PERMISSIVE"}

_REF = "struct<_SK:string>"
_WHO = "struct<_SK:string,_SnowflakeID:string>"

SCHEMAS = {
    "SysInfo": "SiteID string, Version string",
    "EmployeeSuperGroups": (
        f"EmployeeSuperGroup array<struct<_SK:string,Code:string,Description:string,UpdatedBy:{_WHO},"
        f"UpdatedOn:string,EmployeeGroup:array<{_REF}>>>"
    ),
    "Employees": (
        f"Employee array<struct<_SK:string,ID:string,Name:string,LastName:string,FirstName:string,"
        f"ShortName:string,SortName:string,UpdatedBy:{_WHO},UpdatedOn:string>>"
    ),
    "Users": (
        f"User array<struct<_SK:string,_SnowflakeID:string,Active:string,UserName:string,AltUserName:string,"
        f"SystemAdministrator:string,FilterProfile:{_REF},SecurityProfile:{_REF},SeatFilterProfile:string,"
        f"Employee:{_REF},FirstName:string,LastName:string,FirstDayOfWeek:string,TimeZone:{_REF},"
        f"FullName:string,SecondaryLoginID:string>>"
    ),
    "Perspectives": (
        f"Perspective array<struct<_SK:string,Code:string,Description:string,UpdatedBy:{_WHO},UpdatedOn:string,"
        f"State:array<struct<_SK:string,_Default:string,Code:string,Description:string>>>>"
    ),
    "Summaries": (
        f"Summary array<struct<NominalDate:string,Employee:{_REF},EarliestStart:string,LatestStop:string,"
        f"Duration:string,GeneralSegmentCode:string,WorkSegmentCode:{_REF}>>"
    ),
    "TimePeriodResolution": (
        f"EmployeeResolution array<struct<Employee:{_REF},PerspectiveResolution:array<struct<"
        f"Perspective:{_REF},StateSpan:array<struct<Start:string,Stop:string,State:{_REF},NominalDate:string>>>>>>"
    ),
}

_SPAN = f"struct<Start:string,Stop:string,State:{_REF}>"
_ADH = f"struct<_IsWithinScheduled:string,Start:string,Stop:string,Scheduled:{_REF},Actual:{_REF}>"
_STAT = (
    f"struct<State:{_REF},Scheduled:string,Actual:string,InAdherence:string,OutUnscheduled:string,"
    f"OutScheduled:string,TotalInOut:string,Percent:string>"
)


def container_schema(
    scheduled: str = "ScheduledSpan", actual: str = "ActualSpan", adherence: str = "AdherenceSpan",
    statistics: str = "StateStatistics",
) -> str:
    """Schema of an adherence reply; the child element names under the four lists are parameters."""
    return (
        f"ContainerSpan array<struct<Employee:{_REF},Start:string,Stop:string,"
        f"ScheduledSpans:struct<{scheduled}:array<{_SPAN}>>,ActualSpans:struct<{actual}:array<{_SPAN}>>,"
        f"AdherenceSpans:struct<{adherence}:array<{_ADH}>>,Statistics:struct<{statistics}:array<{_STAT}>>>>"
    )


def _strip_prolog(body: Column) -> Column:
    no_decl = F.regexp_replace(body, r"^\s*<\?xml[^>]*\?>", "")
    return F.regexp_replace(no_decl, r"(?s)<!--.*?-->", "")


def parse_body(replies: DataFrame, schema: str) -> DataFrame:
    """Replies with their body parsed into the ``doc`` struct column."""
    return replies.withColumn("doc", F.from_xml(_strip_prolog(F.col("body")), schema, XML_OPTIONS))


def _sk(c: Column) -> Column:
    return clean_text(c.getField("_SK"))


def parse_site_replies(replies: DataFrame) -> DataFrame:
    """Site identifier of each usable SysInfo reply; ``site_ok`` flags a missing one."""
    doc = parse_body(replies, SCHEMAS["SysInfo"])
    site = clean_text(F.col("doc.SiteID"))
    return doc.select("request_id", "site_id", site.alias("reported_site"), site.isNotNull().alias("site_ok"))


def site_rejects(replies: DataFrame) -> DataFrame:
    """Replies that do not say which site they come from."""
    return parse_site_replies(replies).filter(~F.col("site_ok")).withColumn("reason", F.lit("no_site_id"))


def named_employees(replies: DataFrame) -> DataFrame:
    """Which employees each reply speaks of, even if it has nothing to say about them.

    One row per reply and employee of the schedule, summary and adherence endpoints; a perspective reply,
    which concerns everyone, has one row without an employee.
    """
    lists = {"TimePeriodResolution": "EmployeeResolution", "Summaries": "Summary", "ContainerSpans": "ContainerSpan"}
    schema = ",".join(f"{element} array<struct<Employee:{_REF}>>" for element in lists.values())
    people = parse_body(replies.filter(F.col("endpoint").isin(*lists)), schema).select(
        "request_id", "endpoint",
        F.explode(F.coalesce(*[F.col(f"doc.{element}.Employee._SK") for element in lists.values()])).alias("sk"),
    ).select("request_id", "endpoint", clean_text("sk").alias("employee_sk"))
    everyone = replies.filter(F.col("endpoint") == "Perspectives").select(
        "request_id", "endpoint", F.lit(None).cast("string").alias("employee_sk")
    )
    return people.filter(F.col("employee_sk").isNotNull()).distinct().unionByName(everyone)


def parse_supergroup_replies(replies: DataFrame) -> DataFrame:
    """One row per member group with a key, under each supergroup of the reply."""
    doc = parse_body(replies, SCHEMAS["EmployeeSuperGroups"])
    sg = doc.select("request_id", F.posexplode("doc.EmployeeSuperGroup").alias("sg_pos", "sg"))
    groups = sg.select("request_id", "sg_pos", "sg", F.posexplode("sg.EmployeeGroup").alias("group_pos", "g"))
    return groups.select(
        "request_id",
        F.col("sg_pos").cast("int"),
        F.col("group_pos").cast("int"),
        _sk(F.col("sg")).alias("supergroup_sk"),
        clean_text("sg.Code").alias("code"),
        clean_text("sg.Description").alias("description"),
        _sk(F.col("sg.UpdatedBy")).alias("updated_by_sk"),
        parse_ts("sg.UpdatedOn").alias("updated_on"),
        _sk(F.col("g")).alias("group_sk"),
    ).filter(F.col("group_sk").isNotNull())


def _employees(replies: DataFrame) -> DataFrame:
    doc = parse_body(replies, SCHEMAS["Employees"])
    e = doc.select("request_id", "site_id", F.posexplode("doc.Employee").alias("emp_pos", "e"))
    return e.select(
        "request_id",
        F.col("emp_pos").cast("int"),
        _sk(F.col("e")).alias("employee_sk"),
        clean_text("e.ID").alias("id"),
        clean_text("e.Name").alias("name"),
        clean_text("e.LastName").alias("last_name"),
        clean_text("e.FirstName").alias("first_name"),
        clean_text("e.ShortName").alias("short_name"),
        clean_text("e.SortName").alias("sort_name"),
        _sk(F.col("e.UpdatedBy")).alias("updated_by_sk"),
        clean_text("e.UpdatedBy._SnowflakeID").alias("updated_by_external_id"),
        parse_ts("e.UpdatedOn").alias("updated_on"),
        "site_id",
    )


def parse_employee_replies(replies: DataFrame) -> DataFrame:
    """One row per Employee element with a key, stamped with the reply's site."""
    return _employees(replies).filter(F.col("employee_sk").isNotNull())


def employee_rejects(replies: DataFrame) -> DataFrame:
    """Employee elements without a key."""
    return _employees(replies).filter(F.col("employee_sk").isNull()).withColumn("reason", F.lit("no_sk"))


def _users(replies: DataFrame) -> DataFrame:
    doc = parse_body(replies, SCHEMAS["Users"])
    u = doc.select("request_id", F.posexplode("doc.User").alias("user_pos", "u"))
    return u.select(
        "request_id",
        F.col("user_pos").cast("int"),
        _sk(F.col("u")).alias("user_sk"),
        clean_text("u._SnowflakeID").alias("external_id"),
        parse_bool("u.Active").alias("active"),
        clean_text("u.UserName").alias("user_name"),
        clean_text("u.AltUserName").alias("alt_user_name"),
        parse_bool("u.SystemAdministrator").alias("system_administrator"),
        _sk(F.col("u.FilterProfile")).alias("filter_profile_sk"),
        _sk(F.col("u.SecurityProfile")).alias("security_profile_sk"),
        _sk(F.col("u.Employee")).alias("employee_sk"),
        clean_text("u.FirstName").alias("first_name"),
        clean_text("u.LastName").alias("last_name"),
        clean_text("u.FirstDayOfWeek").alias("first_day_of_week"),
        _sk(F.col("u.TimeZone")).alias("timezone_sk"),
        clean_text("u.FullName").alias("full_name"),
        clean_text("u.SecondaryLoginID").alias("secondary_login_id"),
    )


def parse_user_replies(replies: DataFrame) -> DataFrame:
    """One row per User element with a key: login, employee link and external identity."""
    return _users(replies).filter(F.col("user_sk").isNotNull())


def user_rejects(replies: DataFrame) -> DataFrame:
    return _users(replies).filter(F.col("user_sk").isNull()).withColumn("reason", F.lit("no_sk"))


def parse_perspective_replies(replies: DataFrame) -> DataFrame:
    """One row per State of each Perspective, with the perspective's own fields."""
    doc = parse_body(replies, SCHEMAS["Perspectives"])
    p = doc.select("request_id", F.posexplode("doc.Perspective").alias("persp_pos", "p"))
    s = p.select("request_id", "persp_pos", "p", F.posexplode("p.State").alias("state_pos", "s"))
    return s.select(
        "request_id",
        F.col("persp_pos").cast("int"),
        F.col("state_pos").cast("int"),
        _sk(F.col("p")).alias("perspective_sk"),
        clean_text("p.Code").alias("code"),
        clean_text("p.Description").alias("description"),
        _sk(F.col("p.UpdatedBy")).alias("updated_by_sk"),
        parse_ts("p.UpdatedOn").alias("updated_on"),
        _sk(F.col("s")).alias("state_sk"),
        parse_bool("s._Default").alias("is_default"),
        clean_text("s.Code").alias("state_code"),
        clean_text("s.Description").alias("state_description"),
    )


def _summaries(replies: DataFrame) -> DataFrame:
    doc = parse_body(replies, SCHEMAS["Summaries"])
    s = doc.select("request_id", F.posexplode("doc.Summary").alias("summary_pos", "s"))
    return s.select(
        "request_id",
        F.col("summary_pos").cast("int"),
        parse_date("s.NominalDate").alias("nominal_date"),
        _sk(F.col("s.Employee")).alias("employee_sk"),
        parse_ts("s.EarliestStart").alias("shift_start"),
        parse_ts("s.LatestStop").alias("shift_stop"),
        clean_text("s.Duration").alias("duration"),
        clean_text("s.GeneralSegmentCode").alias("general_segment_code"),
        _sk(F.col("s.WorkSegmentCode")).alias("work_segment_code_sk"),
    )


def parse_summary_replies(replies: DataFrame) -> DataFrame:
    """One row per Summary with an employee and a valid nominal date."""
    return _summaries(replies).filter(F.col("employee_sk").isNotNull() & F.col("nominal_date").isNotNull())


def summary_rejects(replies: DataFrame) -> DataFrame:
    """Summaries lacking an employee or a parseable nominal date, with the reason."""
    rows = _summaries(replies)
    reason = F.when(F.col("employee_sk").isNull(), "no_employee").when(F.col("nominal_date").isNull(), "bad_date")
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _schedule_spans(replies: DataFrame) -> DataFrame:
    doc = parse_body(replies, SCHEMAS["TimePeriodResolution"])
    er = doc.select("request_id", F.posexplode("doc.EmployeeResolution").alias("er_pos", "er"))
    pr = er.select("request_id", "er_pos", "er", F.posexplode("er.PerspectiveResolution").alias("pr_pos", "pr"))
    sp = pr.select("request_id", "er_pos", "er", "pr_pos", "pr", F.posexplode("pr.StateSpan").alias("span_pos", "s"))
    earlier = Window.partitionBy("request_id", "er_pos", "pr_pos").orderBy("span_pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    own_state = _sk(F.col("s.State"))
    state_present = F.col("s.State").isNotNull()
    return sp.select(
        "request_id",
        F.col("er_pos").cast("int"),
        F.col("pr_pos").cast("int"),
        F.col("span_pos").cast("int"),
        _sk(F.col("er.Employee")).alias("employee_sk"),
        _sk(F.col("pr.Perspective")).alias("perspective_sk"),
        parse_ts("s.Start").alias("start"),
        parse_ts("s.Stop").alias("stop"),
        F.when(state_present, own_state).otherwise(F.last(own_state, ignorenulls=True).over(earlier)).alias("state_sk"),
        parse_date("s.NominalDate").alias("nominal_date"),
    )


def parse_schedule_replies(replies: DataFrame) -> DataFrame:
    """One schedule span per StateSpan; a missing State takes the nearest earlier span's state."""
    return _schedule_spans(replies).filter(F.col("employee_sk").isNotNull())


def schedule_rejects(replies: DataFrame) -> DataFrame:
    return _schedule_spans(replies).filter(F.col("employee_sk").isNull()).withColumn("reason", F.lit("no_employee"))


def _containers(replies: DataFrame, schema: str) -> DataFrame:
    doc = parse_body(replies, schema)
    c = doc.select("request_id", F.posexplode("doc.ContainerSpan").alias("container_pos", "c"))
    return c.select(
        "request_id", F.col("container_pos").cast("int"), "c",
        _sk(F.col("c.Employee")).alias("employee_sk"),
        parse_ts("c.Start").alias("container_start"),
        parse_ts("c.Stop").alias("container_stop"),
    ).filter(F.col("employee_sk").isNotNull())


def parse_containers(replies: DataFrame) -> DataFrame:
    """One row per container with an employee, even if it holds no span."""
    return _containers(replies, container_schema()).drop("c")


def parse_container_spans(replies: DataFrame, **names: str) -> DataFrame:
    """Scheduled, actual and adherence span rows of every container, with ``kind``.

    The three lists are tagged and concatenated per container, so each body
    is parsed once and exploded once.
    """
    n = {"scheduled": "ScheduledSpan", "actual": "ActualSpan", "adherence": "AdherenceSpan", **names}
    c = _containers(replies, container_schema(n["scheduled"], n["actual"], n["adherence"]))
    entry = (
        "struct<kind:string,span_pos:int,start:string,stop:string,state_sk:string,scheduled_sk:string,"
        "actual_sk:string,within:string>"
    )

    def tagged(path: str, kind: str, adherence: bool) -> Column:
        def one(s, i):
            return F.struct(
                F.lit(kind).alias("kind"), i.alias("span_pos"), s["Start"].alias("start"), s["Stop"].alias("stop"),
                (F.lit(None) if adherence else s["State"]["_SK"]).cast("string").alias("state_sk"),
                (s["Scheduled"]["_SK"] if adherence else F.lit(None)).cast("string").alias("scheduled_sk"),
                (s["Actual"]["_SK"] if adherence else F.lit(None)).cast("string").alias("actual_sk"),
                (s["_IsWithinScheduled"] if adherence else F.lit(None)).cast("string").alias("within"),
            ).cast(entry)
        return F.coalesce(F.transform(F.col(path), one), F.array().cast(f"array<{entry}>"))

    spans = F.concat(
        tagged(f"c.ScheduledSpans.{n['scheduled']}", "scheduled", False),
        tagged(f"c.ActualSpans.{n['actual']}", "actual", False),
        tagged(f"c.AdherenceSpans.{n['adherence']}", "adherence", True),
    )
    rows = c.select(
        "request_id", "container_pos", "employee_sk", "container_start", "container_stop",
        F.explode(spans).alias("s"),
    )
    return rows.select(
        "request_id", "container_pos", F.col("s.kind").alias("kind"), F.col("s.span_pos").alias("span_pos"),
        "employee_sk", "container_start", "container_stop",
        parse_ts("s.start").alias("start"), parse_ts("s.stop").alias("stop"),
        clean_text("s.state_sk").alias("state_sk"),
        clean_text("s.scheduled_sk").alias("scheduled_sk"),
        clean_text("s.actual_sk").alias("actual_sk"),
        parse_bool("s.within").alias("is_within_scheduled"),
    )


def parse_state_statistics(replies: DataFrame, statistics: str = "StateStatistics") -> DataFrame:
    """Per-state statistics of every container, the seven measures kept as text."""
    c = _containers(replies, container_schema(statistics=statistics))
    rows = c.select(
        "request_id", "container_pos", "employee_sk", "container_start", "container_stop",
        F.posexplode(f"c.Statistics.{statistics}").alias("stat_pos", "s"),
    )
    return rows.select(
        "request_id", "container_pos", F.col("stat_pos").cast("int"),
        "employee_sk", "container_start", "container_stop",
        _sk(F.col("s.State")).alias("state_sk"),
        *[clean_text(f"s.{src}").alias(dst) for src, dst in [
            ("Scheduled", "scheduled"), ("Actual", "actual"), ("InAdherence", "in_adherence"),
            ("OutUnscheduled", "out_unscheduled"), ("OutScheduled", "out_scheduled"),
            ("TotalInOut", "total_in_out"), ("Percent", "percent"),
        ]],
    )
