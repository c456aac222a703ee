SELECT job.invoice_id, job.workshop_vat, count(other.seq) AS n_open, n_open >= 3 AS too_full
FROM stored_maintenance job
LEFT JOIN stored_maintenance other
       ON other.workshop_vat = job.workshop_vat AND other.seq < job.seq
      AND job.start_date BETWEEN other.start_date AND other.end_date
WHERE job.workshop_vat IS NOT NULL AND job.start_date IS NOT NULL
GROUP BY job.invoice_id, job.workshop_vat
