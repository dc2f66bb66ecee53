"""DataFrame -> DataFrame jobs of the warehouse.

Staging (``gps``, ``settlements``, ``vendors``, ``orders``), facts and
dimensions (``assignments``, ``dimensions``), marts (``drivers``,
``fulfillment``, ``profitability``), metrics and business questions
(``metrics``, ``questions``), plus two reusable patterns: the bucketed
interval join (``intervals``) and distributed exact percentiles
(``quantiles``). ``incremental`` keeps the event-date partitioned ping fact
current as late loads arrive.
"""
