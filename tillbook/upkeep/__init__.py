"""Jobs that update stored tables with new files, loads, amendments and revisions."""

from tillbook.upkeep.amendments import sale_amendments_merge
from tillbook.upkeep.close import consolidated_sales_close
from tillbook.upkeep.deliveries import sales_files_load, sales_files_manifest
from tillbook.upkeep.incremental import weekly_totals_incremental
from tillbook.upkeep.products import product_hierarchy_history, product_master_upsert
from tillbook.upkeep.restatement import report_restatement

__all__ = [
    "consolidated_sales_close",
    "product_hierarchy_history",
    "product_master_upsert",
    "report_restatement",
    "sale_amendments_merge",
    "sales_files_load",
    "sales_files_manifest",
    "weekly_totals_incremental",
]
