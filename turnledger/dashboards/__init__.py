"""Datasets for the six dashboards and their filter lists.

The summary dashboards (home, finops, diagnostics) are computed for saved ``Selections``, and the drill-down
dashboards (traces, audit, transcript) for ``Drilldowns``. Each panel processes all selections or requests in one pass.
"""
