WITH RECURSIVE marks AS (
    UNPIVOT (SELECT seq, tax_code, badge, licence_no, plate FROM employees_records)
    ON tax_code, badge, licence_no, plate INTO NAME field VALUE content
), links AS (
    SELECT DISTINCT one.seq, other.seq AS linked
    FROM marks one JOIN marks other USING (field, content) WHERE one.seq != other.seq
), reached AS (
    SELECT seq, linked FROM links
    UNION SELECT reached.seq, links.linked FROM reached JOIN links ON links.seq = reached.linked
)
SELECT reached.seq, min(linked) AS group_seq, count(*) AS group_size,
       count(DISTINCT tax_code) AS n_people
FROM reached JOIN employees_records member ON member.seq = linked
GROUP BY reached.seq
