-- Policies with odometer steps that go backwards or exceed 150 miles per hour.
SELECT * FROM odometer_steps WHERE rollback_count + jump_count > 0
