"""Clinic jobs as queries over an input folder.

``as_of`` (for patient ages) and ``data_date`` (for the dated summary) are
parameters.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import clinic
from strata.plans.catalog import job, read_table
from strata.session import written_once

DEFAULT_AS_OF = "2026-09-30"
DEFAULT_DATA_DATE = "2026-03-19"


@job
def dwd_patient(spark, folder, as_of: str = DEFAULT_AS_OF):
    return clinic.clean_patients(read_table(spark, folder, "patients"),
                                 F.lit(as_of).cast("date"))


@job
def dwd_department(spark, folder):
    return clinic.clean_departments(read_table(spark, folder, "departments"))


@job
def dwd_doctor(spark, folder):
    return clinic.clean_doctors(read_table(spark, folder, "doctors"))


@job
def dwd_medicine(spark, folder):
    return clinic.clean_medicines(read_table(spark, folder, "medicines"))


def _clinic(spark, folder, flags=False, doctor_key="doctor_id"):
    return clinic.clinic_visits(read_table(spark, folder, "visits"), dwd_doctor(spark, folder),
                                dwd_patient(spark, folder), doctor_key=doctor_key,
                                with_match_flags=flags)


@job
def dwd_clinic(spark, folder):
    return _clinic(spark, folder)


@job
def dwd_clinic_dept_join(spark, folder):
    return _clinic(spark, folder, doctor_key="dept_id").select(
        "clinic_id", "patient_id", "patient_name", "dept_id", "dept_name", "doctor_id",
        "doctor_name", "visit_date", "fee", "dt")


def _prescriptions(spark, folder, flags=False):
    ctx = clinic.visit_context(read_table(spark, folder, "visits"), dwd_patient(spark, folder),
                               dwd_doctor(spark, folder), dwd_department(spark, folder))
    return clinic.prescription_facts(read_table(spark, folder, "prescriptions"), ctx,
                                     read_table(spark, folder, "medicines"),
                                     with_match_flags=flags)


@job
def dwd_prescription(spark, folder):
    return _prescriptions(spark, folder)


@job
def clinic_load_audit(spark, folder):
    return clinic.load_audit(_clinic(spark, folder, flags=True),
                             _prescriptions(spark, folder, flags=True))


@job
def patient_visit_stats(spark, folder):
    return clinic.patient_visit_stats(dwd_clinic(spark, folder))


@job
def patient_frequent_department(spark, folder):
    return clinic.frequent_department(dwd_clinic(spark, folder))


@job
def patient_frequent_doctor(spark, folder):
    return clinic.frequent_doctor(dwd_clinic(spark, folder))


@job
def patient_main_diagnosis(spark, folder):
    return clinic.main_diagnosis(dwd_clinic(spark, folder))


@job
def patient_prescription_totals(spark, folder):
    return clinic.prescription_totals(dwd_prescription(spark, folder))


def _visit_facts_once(spark, folder):
    """The columns of the visit facts that the summaries read in four branches."""
    return written_once(dwd_clinic(spark, folder).select(*clinic.SUMMARY_INPUT))


@job
def dws_patient_clinic_summary(spark, folder):
    return clinic.patient_summary(_visit_facts_once(spark, folder),
                                  dwd_prescription(spark, folder))


@job
def patient_summary_for_date(spark, folder, data_date: str = DEFAULT_DATA_DATE):
    return clinic.patient_summary_for_date(_visit_facts_once(spark, folder),
                                           dwd_prescription(spark, folder), data_date)


@job
def clinic_department_monthly(spark, folder):
    """The clinic's monthly business figures per department."""
    return clinic.department_months(*[read_table(spark, folder, t) for t in ("visits", "prescriptions", "departments")])


@job
def medicine_stock_outlook(spark, folder):
    """When the clinic has to reorder each medicine."""
    return clinic.stock_outlook(dwd_medicine(spark, folder), *[read_table(spark, folder, t) for t in ("prescriptions", "visits")])
