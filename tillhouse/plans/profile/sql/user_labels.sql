-- uses: current_rows, birthdays
SELECT
    id AS uid,
    birthday,
    age,
    age_group,
    CASE
        WHEN born IS NULL THEN '未知'
        WHEN year(born) < 1950 THEN '早于50年代'
        ELSE birthday[3] || '0年代'
    END AS era,
    [
        '摩羯座', '水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座',
        '狮子座', '处女座', '天秤座', '天蝎座', '射手座', '摩羯座'
    ][
        month(born) + (day(born) >= [20, 19, 21, 20, 21, 22, 23, 23, 23, 24, 23, 22][month(born)])::INT
    ] AS constellation
FROM current_rows
JOIN birthdays USING (msg_id)
