-- Each base profile once, with its age group.
-- uses: user_base_profile, birthdays
SELECT DISTINCT uid, ts_ms, age_group
FROM user_base_profile profile
JOIN (SELECT DISTINCT birthday, age_group FROM birthdays) known ON known.birthday IS NOT DISTINCT FROM profile.birthday
