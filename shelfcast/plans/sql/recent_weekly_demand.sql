SELECT * FROM weekly_demand WHERE week_start > (SELECT max(week_start) - 91 FROM weekly_demand)
