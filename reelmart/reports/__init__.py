"""Reports on revenue, films, customers and store operations.

Most take the paid-rental fact at a grain of one row per rental, as returned by
`reelmart.plans.rentals.get_paid_rentals`. Window functions here run only on aggregates whose
partition sizes are bounded by the number of dates or stores; larger inputs use
`reelmart.operators.running`.
"""
