-- include: landing
-- include: doc
-- include: item
SELECT doc_id, item_pos, defect AS reason FROM item WHERE defect IS NOT NULL
