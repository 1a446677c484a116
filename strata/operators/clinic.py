"""Clinic batch jobs: detail tables with masked patient data, visit and
prescription facts, and per-patient summaries.

The dimension tables (departments, doctors, medicines) have a fixed size,
so Spark broadcasts them by measured size; patients, visits and prescriptions
grow with the data and are joined by shuffle, with adaptive skew handling
for patients who visit very often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import AGE_LABELS_DATED, age_group, stock_band
from strata.functions.ratios import ratio
from strata.functions.text import mask_id_card, mask_name, mask_phone, standard_gender
from strata.functions.times import (completed_years, iso_weekday_text, leading_hour,
                                    parse_date, parse_timestamp)

# Placeholders of a prescription whose medicine is not in the medicine table.
UNKNOWN_MEDICINE_CODE = "未知"
UNKNOWN_MEDICINE_NAME = "未知药品"


def clean_patients(patients: DataFrame, as_of: Column) -> DataFrame:
    """Patient detail rows: keyless rows dropped, name, ID number and phone
    masked, gender standardised and age derived at ``as_of``.  Repeated rows
    stay repeated."""
    return patients.filter(F.col("id").isNotNull()).select(
        F.col("id").cast("long").alias("patient_id"),
        mask_name("patient_name").alias("patient_name"),
        mask_id_card("id_card").alias("id_card"),
        mask_phone("phone").alias("phone"),
        standard_gender("gender").alias("gender"),
        completed_years("birth", as_of).alias("age"),
        "address", "create_time")


def clean_departments(departments: DataFrame) -> DataFrame:
    return departments.filter(F.col("dep_id").isNotNull()) \
        .select("dep_id", "dept_name", "dept_type", "create_time")


DOCTOR_COLUMNS = ["doctor_id", "doctor_name", "dept_id", "dept_name", "title",
                  "id_card", "status", "create_time"]


def clean_doctors(doctors: DataFrame) -> DataFrame:
    """Doctors with an id, copied unmasked; a repeated id stays repeated."""
    return doctors.filter(F.col("doctor_id").isNotNull()).select(*DOCTOR_COLUMNS)


def clean_medicines(medicines: DataFrame) -> DataFrame:
    """Medicines with a code, plus a stock band."""
    return medicines.filter(F.col("med_code").isNotNull()).select(
        "med_code", "med_name", "specification", "unit", "manufacturer", "price",
        "stock", stock_band("stock").alias("stock_status"), "create_time")


CLINIC_COLUMNS = ["clinic_id", "patient_id", "patient_name", "patient_age",
                  "patient_gender", "dept_id", "dept_name", "doctor_id", "doctor_name",
                  "visit_date", "visit_time", "visit_hour", "visit_weekday", "diagnosis",
                  "fee", "payment_type", "create_time", "dt"]


def _visits_with_date(visits: DataFrame) -> DataFrame:
    return visits.filter(F.col("id").isNotNull() & F.col("visit_date").isNotNull())


def _patient_side(dwd_patient: DataFrame) -> DataFrame:
    return dwd_patient.select(F.col("patient_id").alias("_p_id"),
                              F.col("patient_name"), F.col("age").alias("patient_age"),
                              F.col("gender").alias("patient_gender"),
                              F.lit(True).alias("_patient_found"))


def clinic_visits(visits: DataFrame, dwd_doctor: DataFrame, dwd_patient: DataFrame,
                  doctor_key: str = "doctor_id", with_match_flags: bool = False) -> DataFrame:
    """Visit facts: each dated visit with its doctor and masked patient.

    A visit pairs with every doctor row of equal ``doctor_key`` and every
    patient row of its patient id (left joins: a missing side gives nulls).
    ``doctor_key="dept_id"`` pairs a visit with every doctor of its
    department instead, as the first version of the table did.
    """
    v = _visits_with_date(visits).select(
        F.col("id").alias("clinic_id"), "patient_id", F.col("dept_id").alias("_v_dept"),
        F.col("doctor_id").alias("_v_doctor"), F.col("visit_date").alias("_v_date"),
        "visit_time", "diagnosis", "fee", "payment_type",
        F.col("create_time").alias("_v_created"), "dt")
    d = dwd_doctor.select(F.col(doctor_key).alias("_d_key"), "doctor_id", "doctor_name",
                          "dept_name", F.lit(True).alias("_doctor_found"))
    left_key = "_v_doctor" if doctor_key == "doctor_id" else "_v_dept"
    joined = v.join(d, v[left_key] == d["_d_key"], "left")
    p = _patient_side(dwd_patient)
    joined = joined.join(p, joined["patient_id"] == p["_p_id"], "left")
    visit_date = parse_date("_v_date")
    out = joined.select(
        F.col("clinic_id").cast("long"), F.col("patient_id").cast("long"), "patient_name",
        "patient_age", "patient_gender", F.col("_v_dept").cast("long").alias("dept_id"),
        "dept_name", "doctor_id", "doctor_name", visit_date.alias("visit_date"),
        "visit_time", leading_hour("visit_time").alias("visit_hour"),
        iso_weekday_text(visit_date).alias("visit_weekday"), "diagnosis", "fee",
        "payment_type", parse_timestamp("_v_created").alias("create_time"), "dt",
        F.coalesce("_doctor_found", F.lit(False)).alias("_doctor_found"),
        F.coalesce("_patient_found", F.lit(False)).alias("_patient_found"))
    return out if with_match_flags else out.drop("_doctor_found", "_patient_found")


def visit_context(visits: DataFrame, dwd_patient: DataFrame, dwd_doctor: DataFrame,
                  dwd_department: DataFrame) -> DataFrame:
    """Visits with their patient, doctor and department, all three required."""
    v = visits.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_visit_id"), F.col("patient_id").alias("_v_patient"),
        F.col("doctor_id").alias("_v_doctor"), F.col("dept_id").alias("_v_dept"),
        F.col("visit_date").alias("_v_date"))
    p = dwd_patient.select(F.col("patient_id"), F.col("patient_name"))
    d = dwd_doctor.select(F.col("doctor_id"), F.col("doctor_name"))
    dep = dwd_department.select(F.col("dep_id"), F.col("dept_name"))
    ctx = (v.join(p, v["_v_patient"] == p["patient_id"], "inner")
            .join(d, F.col("_v_doctor") == d["doctor_id"], "inner")
            .join(dep, F.col("_v_dept") == dep["dep_id"], "inner"))
    return ctx.select("_visit_id", "patient_id", "patient_name", "doctor_id", "doctor_name",
                      F.col("dep_id").alias("dept_id"), "dept_name",
                      parse_date("_v_date").alias("visit_date"),
                      F.lit(True).alias("_context_found"))


PRESCRIPTION_COLUMNS = ["prescription_id", "visit_id", "patient_id", "patient_name",
                        "doctor_id", "doctor_name", "dept_id", "dept_name",
                        "medicine_code", "medicine_name", "dosage", "frequency",
                        "duration", "unit_price", "quantity", "total_price", "visit_date"]


def prescription_facts(prescriptions: DataFrame, context: DataFrame,
                       medicines: DataFrame, with_match_flags: bool = False) -> DataFrame:
    """Prescriptions with visit context and medicine names (left joins).

    A medicine missing from the medicine table gets the code 未知 and the name
    未知药品 (unknown); the code is text, so the placeholder and real codes
    share one column.
    """
    m = medicines.select(F.col("med_code").alias("_m_code"), "med_name",
                         F.col("price").alias("unit_price"), F.lit(True).alias("_medicine_found"))
    j = prescriptions.join(context, prescriptions["visit_id"] == context["_visit_id"], "left")
    j = j.join(m, j["medicine_id"] == m["_m_code"], "left")
    out = j.select(
        F.col("id").cast("long").alias("prescription_id"), F.col("visit_id").cast("long"),
        F.col("patient_id").cast("long"), "patient_name", "doctor_id", "doctor_name",
        F.col("dept_id").cast("long"), "dept_name",
        F.coalesce(F.col("_m_code").cast("string"), F.lit(UNKNOWN_MEDICINE_CODE)).alias("medicine_code"),
        F.coalesce("med_name", F.lit(UNKNOWN_MEDICINE_NAME)).alias("medicine_name"),
        "dosage", "frequency", "duration", "unit_price", "quantity", "total_price",
        "visit_date",
        F.coalesce("_context_found", F.lit(False)).alias("_context_found"),
        F.coalesce("_medicine_found", F.lit(False)).alias("_medicine_found"))
    return out if with_match_flags else out.drop("_context_found", "_medicine_found")


def load_audit(clinic_flagged: DataFrame, rx_flagged: DataFrame) -> DataFrame:
    """Row counts of the two fact tables and of rows whose lookups missed.
    A row missing both lookups counts once."""
    a = clinic_flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("_doctor_found") | ~F.col("_patient_found")).alias("unmatched_rows")
    ).select(F.lit("dwd_clinic").alias("table_name"), "total_rows", "unmatched_rows")
    b = rx_flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("_context_found") | ~F.col("_medicine_found")).alias("unmatched_rows")
    ).select(F.lit("dwd_prescription").alias("table_name"), "total_rows", "unmatched_rows")
    return a.unionByName(b)


# ---------------------------------------------------------------- summaries

STATS_KEYS = ["patient_id", "patient_name", "patient_gender", "patient_age"]
# What the patient summaries need of the visit facts.
SUMMARY_INPUT = [*STATS_KEYS, "fee", "visit_date", "dept_id", "dept_name", "doctor_id", "doctor_name", "diagnosis", "dt"]


def _interval(first: Column, last: Column, days: Column, floor: bool) -> Column:
    span = F.datediff(last, first).cast("decimal(20,0)")
    gaps = (days - 1).cast("decimal(20,0)")
    if floor:
        q = F.floor(span / F.when(gaps > 0, gaps)).cast("long")
    else:
        q = F.round(span / F.when(gaps > 0, gaps), 0).cast("int")
    return F.when(days <= 1, F.lit(0)).otherwise(q)


def _mean_fee(total: Column, fees: Column, scale: int, precision: int) -> Column:
    # Both sides in cents, so that the mean is exact until it is rounded, once.
    return ratio(total * 100, fees * 100, scale, precision=precision)


def patient_visit_stats(clinic: DataFrame) -> DataFrame:
    """Per patient (id, name, gender, age): visits, fee sum, mean, max and min
    (rounded half up to 2 places), first and last visit date, distinct visit
    days, age group and mean gap in days between visit days."""
    fee = F.col("fee")
    g = clinic.groupBy(*STATS_KEYS).agg(
        F.count(F.lit(1)).alias("total_visit_count"),
        F.sum(fee).alias("_sum"), F.count(fee).alias("_fees"),
        F.max(fee).alias("max_fee"), F.min(fee).alias("min_fee"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        F.count_distinct("visit_date").alias("visit_days_count"))
    return g.select(
        *STATS_KEYS, age_group("patient_age").alias("age_group"), "total_visit_count",
        F.round("_sum", 2).cast("decimal(20,2)").alias("total_fee"),
        _mean_fee(F.col("_sum"), F.col("_fees"), 2, 20).alias("avg_fee_per_visit"),
        F.round("max_fee", 2).cast("decimal(10,2)").alias("max_fee"),
        F.round("min_fee", 2).cast("decimal(10,2)").alias("min_fee"),
        "first_visit_date", "last_visit_date", "visit_days_count",
        _interval(F.col("first_visit_date"), F.col("last_visit_date"),
                  F.col("visit_days_count"), floor=False).cast("int").alias("avg_visit_interval"))


def _most_frequent(df: DataFrame, attrs: list[str], names: list[str],
                   count_name: str) -> DataFrame:
    """Per patient, the attribute tuple with most rows; ties go to the larger
    tuple (null smaller than any value).  Two aggregates, each combined
    map-side, so a patient with very many visits is no hot spot."""
    counted = df.groupBy("patient_id", *attrs).agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy("patient_id").agg(F.max(F.struct("_n", *attrs)).alias("_b"))
    return best.select("patient_id",
                       *[F.col(f"_b.{a}").alias(n) for a, n in zip(attrs, names)],
                       F.col("_b._n").alias(count_name))


def frequent_department(clinic: DataFrame) -> DataFrame:
    return _most_frequent(clinic, ["dept_id", "dept_name"],
                          ["frequent_dept_id", "frequent_dept_name"], "visit_count")


def frequent_doctor(clinic: DataFrame) -> DataFrame:
    return _most_frequent(clinic, ["doctor_id", "doctor_name"],
                          ["frequent_doctor_id", "frequent_doctor_name"], "visit_count")


def main_diagnosis(clinic: DataFrame) -> DataFrame:
    return _most_frequent(clinic, ["diagnosis"], ["main_diagnosis"], "diagnosis_count")


def prescription_totals(rx: DataFrame) -> DataFrame:
    """Distinct prescriptions and total medicine quantity per patient."""
    return rx.groupBy("patient_id").agg(
        F.count_distinct("prescription_id").alias("total_prescription_count"),
        F.sum(F.col("quantity").cast("long")).alias("total_medicine_count"))


SUMMARY_COLUMNS = ["patient_id", "patient_name", "patient_gender", "patient_age",
                   "age_group", "total_visit_count", "total_fee", "avg_fee_per_visit",
                   "max_fee", "min_fee", "first_visit_date", "last_visit_date",
                   "visit_days_count", "avg_visit_interval", "frequent_dept_id",
                   "frequent_dept_name", "frequent_doctor_id", "frequent_doctor_name",
                   "main_diagnosis", "total_prescription_count", "total_medicine_count"]


def patient_summary(clinic: DataFrame, rx: DataFrame) -> DataFrame:
    """Visit statistics extended with favourite department and doctor, main
    diagnosis and prescription totals (null where a part has no row)."""
    parts = [frequent_department(clinic).drop("visit_count"),
             frequent_doctor(clinic).drop("visit_count"),
             main_diagnosis(clinic).drop("diagnosis_count"),
             prescription_totals(rx)]
    out = patient_visit_stats(clinic)
    for part in parts:
        out = out.join(part, "patient_id", "left")
    return out.select(*SUMMARY_COLUMNS)


DATED_SUMMARY_COLUMNS = ["patient_id", "patient_name", "gender", "age", "age_group",
                         "total_visit_count", "total_fee", "avg_fee_per_visit", "max_fee",
                         "min_fee", "frequent_dept_id", "frequent_dept_name",
                         "frequent_doctor_id", "frequent_doctor_name", "first_visit_date",
                         "last_visit_date", "visit_days_count", "avg_visit_interval",
                         "main_diagnosis", "total_prescription_count",
                         "total_medicine_count", "data_date"]


def patient_summary_for_date(clinic: DataFrame, rx: DataFrame, data_date: str) -> DataFrame:
    """Summary for one load date: lifetime visit statistics per patient id
    (fees unrounded, mean gap floored), favourites from that load date's
    visits only and prescription totals of visits on that date (0 when none).
    """
    fee = F.col("fee")
    base = clinic.groupBy("patient_id").agg(
        F.max("patient_name").alias("patient_name"),
        F.max("patient_gender").alias("gender"),
        F.max("patient_age").alias("age"),
        F.count(F.lit(1)).alias("total_visit_count"),
        F.sum(fee).cast("decimal(20,2)").alias("total_fee"),
        _mean_fee(F.sum(fee), F.count(fee), 6, 14).alias("avg_fee_per_visit"),
        F.max(fee).alias("max_fee"), F.min(fee).alias("min_fee"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        F.count_distinct("visit_date").alias("visit_days_count"))
    label = F.when(F.col("patient_id").isNotNull(), age_group("age", AGE_LABELS_DATED))
    base = base.withColumn("age_group", label).withColumn(
        "avg_visit_interval",
        _interval(F.col("first_visit_date"), F.col("last_visit_date"),
                  F.col("visit_days_count"), floor=True).cast("long"))
    on_date = clinic.filter(F.col("dt") == F.lit(data_date))
    rx_on_date = rx.filter(F.col("visit_date") == F.lit(data_date).cast("date"))
    out = base
    for part in [frequent_department(on_date).drop("visit_count"),
                 frequent_doctor(on_date).drop("visit_count"),
                 main_diagnosis(on_date).drop("diagnosis_count"),
                 prescription_totals(rx_on_date)]:
        out = out.join(part, "patient_id", "left")
    out = (out.withColumn("total_prescription_count",
                          F.coalesce("total_prescription_count", F.lit(0)).cast("long"))
              .withColumn("total_medicine_count",
                          F.coalesce("total_medicine_count", F.lit(0)).cast("long"))
              .withColumn("data_date", F.lit(data_date)))
    return out.select(*DATED_SUMMARY_COLUMNS)


def department_months(visits: DataFrame, prescriptions: DataFrame, departments: DataFrame) -> DataFrame:
    """Visits, patients, fees and medicine sales per department and month.

    Repeated rows count once.  A prescription belongs to every department and
    month that its visit id occurs in; medicine sales are summed per visit
    first, so the join carries one row per visit.  Visits without a readable
    date share the null month, those without a department the null department.
    """
    rows = visits.filter(F.col("id").isNotNull()).distinct().withColumn(
        "month", F.trunc(parse_date("visit_date"), "month"))
    group = ["month", "dept_id"]
    counts = rows.groupBy(*group).agg(F.count_distinct("id").alias("visit_count"),
                                      F.count_distinct("patient_id").alias("patient_count"),
                                      F.sum("fee").cast("decimal(20,2)").alias("fee_total"))
    sales = prescriptions.distinct().groupBy("visit_id").agg(F.sum("total_price").alias("price"))
    placed = rows.select("id", *group).distinct().join(sales, F.col("id") == F.col("visit_id"))
    medicine = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.sum("price").cast("decimal(20,2)").alias("medicine_total"))
    names = departments.groupBy("dep_id").agg(F.max("dept_name").alias("dept_name"))
    same = F.col("month").eqNullSafe(F.col("_month")) & F.col("dept_id").eqNullSafe(F.col("_dept_id"))
    return counts.join(medicine, same, "left").join(names, F.col("dept_id") == F.col("dep_id"), "left").select(
        "month", F.col("dept_id").cast("long"), "dept_name", "visit_count", "patient_count", "fee_total", "medicine_total")


def frequent_department_ranked(clinic: DataFrame) -> DataFrame:
    """Ranking form of ``frequent_department``: count per department, then keep
    rank 1 per patient (most visits, then larger id, then larger name).
    Spark plans the rank filter with a per-task group limit, so each task
    ships one candidate per patient; the result equals the aggregate form."""
    from pyspark.sql import Window

    counted = clinic.groupBy("patient_id", "dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("visit_count"))
    w = Window.partitionBy("patient_id").orderBy(
        F.col("visit_count").desc(), F.col("dept_id").desc_nulls_last(),
        F.col("dept_name").desc_nulls_last())
    return (counted.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
            .select("patient_id", F.col("dept_id").alias("frequent_dept_id"),
                    F.col("dept_name").alias("frequent_dept_name"), "visit_count"))


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order`` (a stable look at a table)."""
    return df.orderBy(*order).limit(n)


def stock_outlook(medicines: DataFrame, prescriptions: DataFrame, visits: DataFrame) -> DataFrame:
    """How many days each medicine's stock lasts at its usual use: the quantity
    prescribed over the days from the first visit to the last.  Repeated
    prescription rows count once."""
    used = prescriptions.distinct().groupBy(F.col("medicine_id").alias("med_code")).agg(F.sum(F.col("quantity").cast("long")).alias("used"))
    day = parse_date("visit_date")
    period = visits.agg((F.datediff(F.max(day), F.min(day)) + 1).alias("period_days"))  # one row
    quantity = F.coalesce("used", F.lit(0))
    left = F.floor(F.col("stock").cast("long") * F.col("period_days") / F.when(quantity != 0, quantity))
    return medicines.join(used, "med_code", "left").join(F.broadcast(period)).select(
        "med_code", "med_name", "stock", "stock_status", quantity.alias("used_quantity"), "period_days", left.cast("long").alias("days_left"))
