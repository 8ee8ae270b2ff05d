"""Named jobs over a folder of tables (:mod:`roundhouse.plans.jobs`) and their
reference SQL (:mod:`roundhouse.plans.reference`)."""
