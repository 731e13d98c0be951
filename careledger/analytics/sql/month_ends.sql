-- The 99 month ends from September 2010 to November 2018.
SELECT last_day(DATE '2010-09-01' + to_months(step::INT)) AS month_end FROM range(99) AS months(step)
