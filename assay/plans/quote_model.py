"""The quote schedule-item target table and its source-to-target mapping.

The target table has 50 columns.  Text columns carry a declared length; the mapping cuts text to
that length the way a cast to a bounded text type stores it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import bounded_text, first_non_null, text_of
from assay.operators.staging import active_flag


@dataclass(frozen=True)
class Mapped:
    """One target column: where its value comes from, its stored type and declared text length.

    Exactly one of ``source`` (a column of the joined input), ``constant``, ``first_of`` (first
    non-null of these columns, as text) or ``derive`` (an expression) gives the value; none of them
    means a typed null.
    """

    target: str
    sql_type: str
    length: int | None = None
    source: str | None = None
    constant: str | None = None
    first_of: tuple[str, ...] = ()
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        if self.constant is not None:
            v = F.lit(self.constant)
        elif self.first_of:
            v = first_non_null(*[text_of(c) for c in self.first_of])
        elif self.derive is not None:
            v = self.derive()
        elif self.source is not None:
            v = F.col(self.source)
        else:
            v = F.lit(None)
        if self.length is not None:
            return bounded_text(v, self.length).alias(self.target)
        return v.cast(self.sql_type).alias(self.target)


STRING = "string"
NTZ = "timestamp_ntz"

# The schedule-item target table, in its stored column order, with the expected-side mapping
# from staging (items, coverage codes and amounts, recreational detail, plan locations) and the
# quote header.
SCHEDULE_ITEM_MAPPING: tuple[Mapped, ...] = (
    Mapped("Policy_Transaction_Effective_Date", "bigint", source="Policy_Transaction_Effective_Date"),
    Mapped("Policy_Transaction_Expiry_Date", NTZ, source="Record_Expiry_Date"),
    Mapped("Quote_Policy_Number", STRING, 256, source="pol_no"),
    Mapped("Quote_Line_Scheduled_Item_Unique_Key", "bigint", source="pol_item_ins_no"),
    Mapped("Record_Effective_Date", NTZ, source="pol_ver_dt"),
    Mapped("Quote_Line_Coverage_ID", STRING, 100, source="pol_cov_no"),
    Mapped("Address_ID", STRING, 256, source="loc_no"),
    Mapped("Location_ID", STRING, 100, source="pol_ver_planloc_no"),
    Mapped("Coverable_Type_ID", STRING, 255),
    Mapped("Schedule_Number", "int", source="sch_no"),
    Mapped("Schedule_Sequence_Number", "int", source="sch_seq_no"),
    Mapped("Schedule_Item_Type_Source_Code", STRING, 255, source="item_ins_typ"),
    Mapped("Limit_Amount", "decimal(15,2)", source="cov_amt"),
    Mapped("Limit_Source_Code", STRING, 255),
    Mapped("Deductible_Source_Code", STRING, 255, source="deduct_amt"),
    Mapped("Schedule_Item_Description1", STRING, 256, source="pol_item_desc1"),
    Mapped("Schedule_Item_Description2", STRING, 256, source="pol_item_desc2"),
    Mapped("Schedule_Item_Description3", STRING, 256, source="pol_item_desc3"),
    Mapped("Schedule_Item_Description4", STRING, 256, source="pol_item_desc4"),
    Mapped("Make_Year_Number", "int", source="rec_yr"),
    Mapped("Make_Name", STRING, 256, source="rec_yr"),
    Mapped("Model_Name", STRING, 256, source="rec_model"),
    Mapped("Appraised_Date", NTZ, source="appraisal_dt"),
    Mapped("Additional_Interest_Name", STRING, 100),
    Mapped("Horsepower_Number", "int", source="rec_hp"),
    Mapped("Maximum_Speed_Number", "int", source="rec_max_speed"),
    Mapped("Maximum_Speed_Unit_Source_Code", STRING, 255, source="rec_max_speed_unit"),
    Mapped("Length_Number", "int", source="rec_len"),
    Mapped("Engine_Number", "int", source="rec_engine_cc"),
    Mapped("Engine_Unit_Source_Code", STRING, 255, first_of=("rec_hp", "rec_engine_cc")),
    Mapped("Schedule_Item_Address", STRING, 256),
    Mapped("Schedule_Item_Postal_Code", STRING, 256),
    Mapped("Form_Source_Code", STRING, 256),
    Mapped("Occupancy_Source_Code", STRING, 256),
    Mapped("Recreational_Inboard_Indicator", STRING, 100, source="rec_inboard_ind"),
    Mapped("Condition_ID", STRING, 100),
    Mapped("Exclusion_ID_ID", STRING, 100),
    Mapped("Named_Insured_ID", STRING, 100),
    Mapped("Recreational_Length_Unit_Source_Code", STRING, 255, source="rec_len_unit"),
    Mapped("Recreational_Cooking_Facility_Indicator", STRING, 100, source="rec_cooking_fac_ind"),
    Mapped("Recreational_Engine_CC_Number", STRING, 100, source="rec_engine_cc"),
    Mapped("Quote_Insured_Party_Surrogate_Key", "bigint"),
    Mapped("Policy_line_Scheduled_Item_Surrogate_key", "bigint"),
    Mapped("Source_System_Code", STRING, constant="GIS"),
    Mapped("Audit_Is_Active_Record", STRING, derive=lambda: active_flag("Record_Expiry_Date")),
    Mapped("Audit_Is_Delete_Record", STRING, constant="0"),
    Mapped("Last_Valid_Quote_Date", NTZ),
    Mapped("Quote_Version_ID", STRING, 100, constant="-1"),
    Mapped("Quote_owning_Coverable_ID", STRING, 100),
    Mapped("Policy_Line_Scheduled_Item_ID", STRING, 100),
)

SCHEDULE_ITEM_COLUMNS: list[str] = [m.target for m in SCHEDULE_ITEM_MAPPING]
SCHEDULE_ITEM_TYPES: dict[str, str] = {m.target: m.sql_type for m in SCHEDULE_ITEM_MAPPING}
SCHEDULE_ITEM_LENGTHS: dict[str, int] = {
    m.target: m.length for m in SCHEDULE_ITEM_MAPPING if m.length is not None
}

# Key of the duplicate and null checks, and the narrower key the reconciliation matches on.
BUSINESS_KEY = [
    "Quote_Line_Scheduled_Item_Unique_Key",
    "Policy_Transaction_Effective_Date",
    "Record_Effective_Date",
]
MATCH_KEY = ["Quote_Line_Scheduled_Item_Unique_Key", "Record_Effective_Date"]
# Row comparison leaves out the two audit flags.
COMPARED_COLUMNS = [
    c for c in SCHEDULE_ITEM_COLUMNS if c not in ("Audit_Is_Active_Record", "Audit_Is_Delete_Record")
]
# Columns that identify a loaded row in audit output.
ROW_ID_COLUMNS = [
    "Source_System_Code",
    "Quote_Line_Scheduled_Item_Unique_Key",
    "Record_Effective_Date",
    "Quote_Line_Coverage_ID",
]

# Staging item text that the mapping cuts, with the target length it is cut to.
STAGING_ITEM_LIMITS = {
    "pol_no": 256,
    "item_ins_typ": 255,
    "pol_item_desc1": 256,
    "pol_item_desc2": 256,
    "pol_item_desc3": 256,
    "pol_item_desc4": 256,
}


def apply_mapping(
    df: DataFrame, mapping: tuple[Mapped, ...] = SCHEDULE_ITEM_MAPPING, source: str = "GIS"
) -> DataFrame:
    """One projection from the joined sources to the target columns, then ``DISTINCT``.

    ``source`` labels the rows with the source system they were built for.
    """
    label = F.lit(source).alias("Source_System_Code")
    return df.select(*[label if m.target == "Source_System_Code" else m.value() for m in mapping]).distinct()


def conform_schedule_items(df: DataFrame) -> DataFrame:
    """Loaded rows shaped to the declared target: stored types, text cut to declared lengths."""
    cols = []
    for m in SCHEDULE_ITEM_MAPPING:
        if m.length is not None:
            cols.append(bounded_text(F.col(m.target), m.length).alias(m.target))
        else:
            cols.append(F.col(m.target).cast(m.sql_type).alias(m.target))
    return df.select(*cols)
